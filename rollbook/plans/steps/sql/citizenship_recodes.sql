-- Recode each person's own citizenship code. An unmapped code gives null.
SELECT person_id, citizen_code, citizenship
FROM clean_person_bio
-- The local citizenship codes, each with the recipient's code.
LEFT JOIN (VALUES ('Y', 1), ('N', 3), ('U', -1)) codes(citizen_code, citizenship)
    USING (citizen_code)
