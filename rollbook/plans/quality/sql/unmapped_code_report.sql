-- List the local codes that no rule or description covers, with how widely they are used.
WITH unmapped(field, raw_value, person_id) AS (
    SELECT 'sex', sex, person_id FROM sex_and_marital_recodes WHERE sex_status = -1
    UNION ALL
    SELECT 'marital_code', marital_code, person_id FROM sex_and_marital_recodes
    WHERE marital_status = -1
    UNION ALL
    SELECT 'citizen_code', citizen_code, person_id FROM citizenship_recodes
    WHERE citizenship IS NULL
    UNION ALL
    SELECT 'ethnicity_code', ethnicity_code, person_id FROM ethnicity_recodes WHERE hispanic IS NULL
    UNION ALL
    SELECT 'residency_code', residency_code, person_id FROM residency_recodes WHERE residency = -99
    UNION ALL
    SELECT 'school_code', school_code, person_id FROM named_school_records WHERE school_name IS NULL
    UNION ALL
    SELECT 'race_code', code, person_id
    FROM clean_person_codes LEFT JOIN clean_code_labels USING (code_type, code)
    WHERE code_type = 'RACE'
        AND (description IS NULL OR code NOT IN ('0', '1', '2', '3', '4', '5', '6'))
)
SELECT field, raw_value, count(*) AS row_count, count(DISTINCT person_id) AS persons
FROM unmapped
WHERE raw_value IS NOT NULL
GROUP BY field, raw_value
