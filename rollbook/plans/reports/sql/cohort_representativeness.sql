-- Compare the make-up of the sample with that of all persons on file.
WITH persons AS (
    SELECT *, person_id IN (SELECT person_id FROM students) AS is_student FROM clean_person_bio
), traits AS (
    SELECT
        is_student,
        unnest(['sex', 'marital_code', 'citizen_code', 'ethnicity_code', 'birth_year']) AS trait,
        unnest([sex, marital_code, citizen_code, ethnicity_code, year(birth_date)::VARCHAR])
            AS trait_value
    FROM persons
)
SELECT
    trait,
    trait_value,
    count(*) AS persons,
    count(*) FILTER (is_student) AS students,
    (count(*) FILTER (is_student) / (SELECT nullif(count(*), 0) FROM persons WHERE is_student))
        / (count(*) / (SELECT count(*) FROM persons)) AS ratio
FROM traits
GROUP BY trait, trait_value
