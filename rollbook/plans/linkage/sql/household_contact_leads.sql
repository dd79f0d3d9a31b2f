-- Suggest the eldest of each student's household for the contact fields that are left blank.
WITH members AS (
    SELECT household_id, person_id, nullif(birth_date::DATE, DATE '1901-01-01') AS born
    FROM household_clusters LEFT JOIN person_bio USING (person_id)
), eldest AS (
    SELECT household_id, first(person_id ORDER BY born, person_id) AS contact_id, min(born) AS since
    FROM members WHERE born IS NOT NULL GROUP BY household_id
)
SELECT person_id, contact_id, year(age(born, since))::INTEGER AS years_older,
    years_older >= 16 AS may_be_parent
FROM members JOIN students USING (person_id) JOIN eldest USING (household_id)
WHERE person_id <> contact_id
