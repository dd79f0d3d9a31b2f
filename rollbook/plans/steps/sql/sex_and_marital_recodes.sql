-- Recode sex and marital status. An unmapped or absent code gives the code for missing.
SELECT person_id, sex, marital_code,
    CASE sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END AS sex_status,
    CASE marital_code WHEN 'S' THEN 0 WHEN 'M' THEN 1 ELSE -1 END AS marital_status
FROM clean_person_bio
