-- Find each student's most recent former surname, to help trace them in a follow-up study.
WITH names AS (
    SELECT *, lower(trim(last_name, ' ')) AS surname
    FROM clean_person_names JOIN students USING (person_id)
    WHERE last_name IS NOT NULL
)
SELECT person_id, last_name AS former_last_name, activity_date,
    count(DISTINCT surname) OVER (PARTITION BY person_id) AS former_surnames
FROM names
ANTI JOIN (SELECT * FROM names WHERE change_ind IS NULL) USING (person_id, surname)
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST, last_name DESC
) = 1
