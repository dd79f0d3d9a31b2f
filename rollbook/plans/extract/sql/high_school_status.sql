-- Tell how and in which year each student completed high school.
SELECT
    person_id,
    CASE
        WHEN admit_code = 'GED' THEN 2
        WHEN school_code IS NULL THEN -1
        WHEN school_code = 'H77777' THEN 4
        ELSE if(admit_code IN ('GRAD', '6SEM') OR school_name <> 'Unknown', 1, -1)
    END AS HighSchoolType,
    year(graduation_date)::INTEGER AS GraduationYear
FROM students LEFT JOIN latest_schools USING (person_id)
