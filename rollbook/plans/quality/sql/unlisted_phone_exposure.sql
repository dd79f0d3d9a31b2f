-- Find phone numbers that would be submitted although another row marks them as unlisted.
WITH submitted AS (
    SELECT person_id, phone_type, regexp_replace(full_number, '\D', '', 'g') AS number
    FROM latest_listed_phones JOIN students USING (person_id)
    WHERE phone_type IN ('MA', 'PR')
), marks AS (
    SELECT person_id AS marked_by,
        regexp_replace(concat(area_code, phone_number), '\D', '', 'g') AS number
    FROM phones
    WHERE unlisted_ind = 'Y'
)
SELECT person_id, phone_type,
    bool_or(marked_by = person_id) AS marked_by_self,
    count(DISTINCT marked_by) FILTER (marked_by <> person_id) AS other_persons
FROM submitted JOIN marks USING (number)
WHERE length(number) = 10 AND number <> repeat(number[1], 10)
GROUP BY person_id, phone_type
