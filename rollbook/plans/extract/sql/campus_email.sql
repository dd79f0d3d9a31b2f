-- Give each student's latest active mail address in the campus domain.
SELECT person_id, lower(email) AS CAMPUSEMAILADDRESS
FROM students LEFT JOIN latest_campus_emails USING (person_id)
