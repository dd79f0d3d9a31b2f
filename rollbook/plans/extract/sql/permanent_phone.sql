-- Give each student's latest permanent phone number that is not unlisted.
SELECT s.person_id, full_number AS Phone2Number, 1 AS Phone2Type
FROM students s
LEFT JOIN latest_listed_phones p ON p.person_id = s.person_id AND phone_type = 'PR'
