-- Give each current name row the fields of the record for which there is no data.
SELECT person_id AS StudentID, COLUMNS('^(Maiden|Spouse|Parent|Oth|Additional)')
FROM current_name_rows LEFT JOIN (FROM build_extract LIMIT 0) ON false
