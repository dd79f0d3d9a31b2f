-- Recode each ethnicity code, read as a number, to the Hispanic indicator.
SELECT person_id, ethnicity_code,
    CASE try_cast(ethnicity_code AS DECIMAL(38, 10)) WHEN 1 THEN 0 WHEN 2 THEN 1 END AS hispanic
FROM clean_person_bio
