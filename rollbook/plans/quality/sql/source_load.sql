-- The report on each column of the cleaned source tables.
WITH source_rows(table_name, content) AS (
    SELECT 'study_cohort', to_json(t) FROM study_cohort t
    UNION ALL SELECT 'person_names', to_json(t) FROM person_names t
    UNION ALL SELECT 'person_bio', to_json(t) FROM person_bio t
    UNION ALL SELECT 'visas', to_json(t) FROM visas t
    UNION ALL SELECT 'account_txns', to_json(t) FROM account_txns t
    UNION ALL SELECT 'person_codes', to_json(t) FROM person_codes t
    UNION ALL SELECT 'code_labels', to_json(t) FROM code_labels t
    UNION ALL SELECT 'high_schools', to_json(t) FROM high_schools t
    UNION ALL SELECT 'student_terms', to_json(t) FROM student_terms t
    UNION ALL SELECT 'addresses', to_json(t) FROM addresses t
    UNION ALL SELECT 'phones', to_json(t) FROM phones t
    UNION ALL SELECT 'emails', to_json(t) FROM emails t
)
SELECT
    table_name,
    column_name,
    count(content) AS row_count,
    count(content) - count(nullif(content ->> column_name, '')) AS null_count,
    count(*) FILTER ((content ->> column_name) = '') AS blanked_count,
    (max(length(nullif(content ->> column_name, ''))) FILTER (data_type = 'VARCHAR'))::INTEGER
        AS max_length
FROM information_schema.columns LEFT JOIN source_rows USING (table_name)
WHERE table_name IN (
    'study_cohort', 'person_names', 'person_bio', 'visas', 'account_txns', 'person_codes',
    'code_labels', 'high_schools', 'student_terms', 'addresses', 'phones', 'emails'
)
GROUP BY table_name, column_name
