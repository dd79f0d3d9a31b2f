-- Count, per table, the keys that repeat and those whose rows disagree.
WITH keys(table_name, copies, versions) AS (
    SELECT 'person_names', count(*), count(DISTINCT t) FROM current_name_rows t GROUP BY person_id
    UNION ALL
    SELECT 'person_bio', count(*), count(DISTINCT t) FROM clean_person_bio t GROUP BY person_id
    UNION ALL
    SELECT 'study_cohort', count(*), count(DISTINCT [study_id]) FROM study_cohort GROUP BY person_id
    UNION ALL
    SELECT 'code_labels', count(*), count(DISTINCT t) FROM clean_code_labels t
    GROUP BY code_type, code
    UNION ALL
    SELECT 'account_txns', count(*), count(DISTINCT t) FROM clean_account_txns t GROUP BY txn_id
    UNION ALL
    SELECT 'visas', count(*), count(DISTINCT t) FROM clean_visas t GROUP BY person_id, seq_no
    UNION ALL
    SELECT 'student_terms', count(*), count(DISTINCT t) FROM clean_student_terms t
    GROUP BY person_id, term_code
    UNION ALL
    SELECT 'addresses', count(*), count(DISTINCT t) FROM clean_addresses t
    GROUP BY person_id, addr_type, seq_no
    UNION ALL
    SELECT 'phones', count(*), count(DISTINCT t) FROM clean_phones t
    GROUP BY person_id, phone_type, seq_no
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS key_count,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys
FROM unnest([
    'person_names', 'person_bio', 'study_cohort', 'code_labels', 'account_txns',
    'visas', 'student_terms', 'addresses', 'phones'
]) checked(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
