-- Count students by the ways in which they can be reached, using old rows as well as new.
WITH ways(person_id, way) AS (
    SELECT person_id, 'address ' || addr_type FROM clean_addresses WHERE line1 IS NOT NULL
    UNION
    SELECT person_id, 'phone ' || phone_type FROM listed_phones WHERE phone_number IS NOT NULL
    UNION
    SELECT person_id, 'campus' FROM latest_campus_emails
    UNION
    SELECT person_id, 'preferred' FROM active_preferred_emails WHERE email IS NOT NULL
)
SELECT
    list_contains(held, 'address PR') AS permanent_address,
    list_contains(held, 'address MA') AS mailing_address,
    list_contains(held, 'phone PR') AS permanent_phone,
    list_contains(held, 'phone MA') AS local_phone,
    list_contains(held, 'campus') AS campus_email,
    list_contains(held, 'preferred') AS preferred_email,
    count(*) AS students
FROM (SELECT list(way) AS held FROM students LEFT JOIN ways USING (person_id) GROUP BY person_id)
GROUP BY ALL
