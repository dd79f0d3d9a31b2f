-- Count students by their exact combination of races, which "two or more" hides.
WITH combinations AS (
    SELECT person_id, string_agg(code, '' ORDER BY code) AS codes
    FROM distinct_races
    WHERE code IN ('1', '2', '3', '4', '5')
    GROUP BY person_id
)
SELECT
    coalesce(codes, 'none') AS races,
    coalesce(length(codes), 0)::INTEGER AS race_count,
    count(*) AS students,
    count(*) FILTER (ethnicity_code = '2') AS hispanic_students
FROM students
LEFT JOIN combinations USING (person_id)
LEFT JOIN person_bio USING (person_id)
GROUP BY codes
