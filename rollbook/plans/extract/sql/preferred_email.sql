-- Give each student's latest active preferred mail address.
SELECT person_id, lower(email) AS PreferredEmailAddress
FROM students LEFT JOIN latest_preferred_emails USING (person_id)
