-- Flatten the races of everyone on file into columns and assign one reporting category.
WITH categorized AS (
    SELECT
        person_id,
        CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender,
        unknown_race AS unknown_desc,
        americanindian AS amerind_desc,
        asian AS asian_desc,
        black AS black_desc,
        nativehaw AS nativehaw_desc,
        white AS white_desc,
        international AS intl_desc,
        CASE
            WHEN international IS NOT NULL THEN 6
            WHEN ethnicity_code = '2' THEN 3
            WHEN race_count > 1 THEN 9
            ELSE coalesce(sole_category, 7)
        END AS category_code
    FROM clean_person_bio
    LEFT JOIN race_descriptions USING (person_id)
    LEFT JOIN race_counts USING (person_id)
    LEFT JOIN (
        SELECT person_id, min(category) AS sole_category
        FROM distinct_person_codes
        -- The category of each race code that stands alone.
        JOIN (VALUES ('1', 5), ('2', 4), ('3', 2), ('4', 8), ('5', 1)) alone(code, category)
            USING (code)
        WHERE code_type = 'RACE' AND description IS NOT NULL
        GROUP BY person_id
    ) USING (person_id)
)
SELECT
    *,
    -- The labels of the categories 1 to 9.
    [
        'White',
        'Black or African-American ',
        'Hispanic or Latino',
        'Asian',
        'American Indian or Alaskan Native',
        'International',
        'Unknown or Not Reported',
        'Native Hawaiian or Other Pacific Islander Only',
        'Two or More Races'
    ][category_code] AS category_label
FROM categorized
