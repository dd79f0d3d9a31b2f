-- Lay out each current name row as the record's id and name fields.
SELECT person_id AS StudentID, first_name AS Firstname, middle_name AS Middlename,
    last_name AS Lastname
FROM current_name_rows
