-- Give each student's latest local phone number that is not unlisted.
SELECT s.person_id, full_number AS Phone1Number, 1 AS Phone1Type
FROM students s
LEFT JOIN latest_listed_phones p ON p.person_id = s.person_id AND phone_type = 'MA'
