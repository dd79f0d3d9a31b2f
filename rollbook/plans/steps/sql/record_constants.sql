-- Give each current name row the fields that are the same in every record.
SELECT 1 AS FileSpecVers, 999001 AS InstituteID, person_id AS StudentID,
    1 AS Phone1Type, 1 AS Phone2Type,
    -1 AS RelOtherContacttoStudent, -1 AS RelAddlContacttoStudent
FROM current_name_rows
