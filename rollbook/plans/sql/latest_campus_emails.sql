-- Each person's latest active mail address in the campus domain.
SELECT person_id, activity_date, email
FROM campus_domain_emails
WHERE status_ind = 'A'
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST, email DESC
) = 1
