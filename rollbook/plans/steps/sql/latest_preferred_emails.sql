-- Pick each person's latest mail address among those that are active and preferred.
SELECT person_id, activity_date, email
FROM active_preferred_emails
QUALIFY row_number() OVER (
    PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST, email DESC
) = 1
