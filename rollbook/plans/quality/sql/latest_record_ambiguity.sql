-- Show where a pick of the latest record is decided by a tie or by a missing sort value.
WITH ranked(pick, person_id, missing, place) AS (
    SELECT 'visa', person_id, seq_no IS NULL,
        rank() OVER (PARTITION BY person_id ORDER BY seq_no DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM clean_visas)
    UNION ALL
    SELECT 'school', person_id, activity_date IS NULL,
        rank() OVER (PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM clean_high_schools)
    UNION ALL
    SELECT 'residency', person_id, term_code IS NULL,
        rank() OVER (PARTITION BY person_id ORDER BY term_code DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM clean_student_terms)
    UNION ALL
    SELECT if(addr_type = 'PR', 'permanent_address', 'mailing_address'), person_id, seq_no IS NULL,
        rank() OVER (PARTITION BY person_id, addr_type ORDER BY seq_no DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM clean_addresses WHERE addr_type IN ('PR', 'MA'))
    UNION ALL
    SELECT if(phone_type = 'PR', 'permanent_phone', 'local_phone'), person_id, seq_no IS NULL,
        rank() OVER (PARTITION BY person_id, phone_type ORDER BY seq_no DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM listed_phones WHERE phone_type IN ('PR', 'MA'))
    UNION ALL
    SELECT 'campus_email', person_id, activity_date IS NULL,
        rank() OVER (PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM campus_domain_emails WHERE status_ind = 'A')
    UNION ALL
    SELECT 'preferred_email', person_id, activity_date IS NULL,
        rank() OVER (PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST)
    FROM (SELECT DISTINCT * FROM active_preferred_emails)
)
SELECT pick, person_id, count(*) FILTER (place = 1) AS tied_rows,
    count(DISTINCT missing) = 2 AS null_wins
FROM ranked
GROUP BY pick, person_id
HAVING tied_rows > 1 OR null_wins
