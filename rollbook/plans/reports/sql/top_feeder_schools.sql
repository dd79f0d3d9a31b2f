-- Rank the high schools that sent the most students in each graduation year.
WITH counts AS (
    SELECT year(graduation_date)::INTEGER AS graduation_year, school_code, school_name,
        count(*) AS students
    FROM students JOIN latest_schools USING (person_id)
    WHERE graduation_date IS NOT NULL AND school_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    graduation_year,
    row_number() OVER (PARTITION BY graduation_year ORDER BY students DESC, school_code)::INTEGER
        AS school_rank,
    school_code,
    school_name,
    students,
    students / sum(students) OVER (PARTITION BY graduation_year) AS share
FROM counts
QUALIFY school_rank <= 10
