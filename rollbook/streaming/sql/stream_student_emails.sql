-- Keep the students' campus and preferred mail addresses current.
SELECT person_id, lower(campus.email) AS campus_email, lower(preferred.email) AS preferred_email
FROM latest_campus_emails campus
FULL JOIN latest_preferred_emails preferred USING (person_id)
JOIN students USING (person_id)
