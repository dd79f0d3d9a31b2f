-- Tell whether each student is an in-state resident in their latest term.
SELECT person_id, coalesce(residency, -1) AS ResidentofState
FROM students LEFT JOIN residency_recodes USING (person_id)
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY term_code DESC NULLS FIRST, residency_code DESC
) = 1
