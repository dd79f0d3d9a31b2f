-- Count students by race reporting category and gender, with totals on both sides.
SELECT coalesce(c, 'all') AS category, coalesce(g, 'all') AS gender, count(*) AS students
FROM (
    SELECT coalesce(category_code::VARCHAR, 'none') AS c, coalesce(gender, 'Not reported') AS g
    FROM students LEFT JOIN race_reporting_category USING (person_id)
)
GROUP BY CUBE (c, g)
