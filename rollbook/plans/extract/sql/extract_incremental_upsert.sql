-- Load a stored extract period by period, and return its records.
WITH activity AS (
    SELECT person_id, activity_date FROM person_names
    UNION ALL SELECT person_id, activity_date FROM visas
    UNION ALL SELECT person_id, activity_date FROM account_txns
    UNION ALL SELECT person_id, activity_date FROM person_codes
    UNION ALL SELECT person_id, activity_date FROM high_schools
    UNION ALL SELECT person_id, activity_date FROM student_terms
    UNION ALL SELECT person_id, activity_date FROM addresses
    UNION ALL SELECT person_id, activity_date FROM phones
    UNION ALL SELECT person_id, activity_date FROM emails
)
SELECT
    StudentID,
    record,
    CASE
        WHEN newest >= TIMESTAMP '2017-01-01' THEN 3
        WHEN newest >= TIMESTAMP '2016-10-01' THEN 2
        WHEN newest >= TIMESTAMP '2016-07-01' THEN 1
        ELSE 0
    END AS last_delivery
FROM student_extract
JOIN (SELECT person_id, max(activity_date) AS newest FROM activity GROUP BY person_id)
    ON person_id = StudentID
