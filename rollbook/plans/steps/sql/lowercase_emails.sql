-- Put each mail address in lower case, without trimming it.
SELECT person_id, email, lower(email) AS lowercase FROM clean_emails
