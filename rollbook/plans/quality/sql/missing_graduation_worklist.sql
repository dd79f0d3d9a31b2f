-- List the students without a graduation year, with the cause and any other year on file.
WITH histories AS (
    SELECT person_id, count(*) AS records, max(year(graduation_date))::INTEGER AS other_year
    FROM high_schools
    GROUP BY person_id
)
SELECT
    person_id,
    CASE
        WHEN records IS NULL THEN 'no_record'
        WHEN other_year IS NULL THEN 'never_dated'
        ELSE 'dated_elsewhere'
    END AS reason,
    coalesce(records, 0) AS school_records,
    school_code,
    school_name,
    other_year
FROM students
LEFT JOIN latest_schools USING (person_id)
LEFT JOIN histories USING (person_id)
WHERE graduation_date IS NULL
