-- Find the rows that can never reach an extract because their person has no current name.
WITH records(table_name, person_id) AS (
    SELECT 'person_bio', person_id FROM person_bio
    UNION ALL SELECT 'visas', person_id FROM visas
    UNION ALL SELECT 'account_txns', person_id FROM account_txns
    UNION ALL SELECT 'person_codes', person_id FROM person_codes
    UNION ALL SELECT 'high_schools', person_id FROM high_schools
    UNION ALL SELECT 'student_terms', person_id FROM student_terms
    UNION ALL SELECT 'addresses', person_id FROM addresses
    UNION ALL SELECT 'phones', person_id FROM phones
    UNION ALL SELECT 'emails', person_id FROM emails
)
SELECT table_name, person_id, count(*) AS row_count,
    person_id IN (SELECT person_id FROM person_names) AS has_superseded_name
FROM records
WHERE person_id NOT IN (SELECT person_id FROM current_name_rows)
GROUP BY table_name, person_id
