-- Count the submitted contact details by the year in which they were last edited.
WITH ranked(pick, person_id, activity_date, place) AS (
    SELECT if(addr_type = 'PR', 'permanent_address', 'mailing_address'), person_id, activity_date,
        row_number() OVER (
            PARTITION BY person_id, addr_type
            ORDER BY seq_no DESC NULLS FIRST, line1 DESC, line2 DESC, line3 DESC, city DESC,
                state_code DESC, zip DESC, if(addr_type = 'PR', nation_code, NULL) DESC,
                activity_date DESC
        )
    FROM clean_addresses
    WHERE addr_type IN ('PR', 'MA')
    UNION ALL
    SELECT if(phone_type = 'PR', 'permanent_phone', 'local_phone'), person_id, activity_date,
        row_number() OVER (
            PARTITION BY person_id, phone_type
            ORDER BY seq_no DESC NULLS FIRST, area_code DESC, phone_number DESC, activity_date DESC
        )
    FROM listed_phones
    WHERE phone_type IN ('PR', 'MA')
    UNION ALL
    SELECT 'campus_email', person_id, activity_date,
        row_number() OVER (PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST)
    FROM campus_domain_emails
    WHERE status_ind = 'A'
    UNION ALL
    SELECT 'preferred_email', person_id, activity_date,
        row_number() OVER (PARTITION BY person_id ORDER BY activity_date DESC NULLS FIRST)
    FROM active_preferred_emails
), picked AS (
    SELECT *, max(activity_date) OVER (PARTITION BY pick, person_id) AS last_edit
    FROM ranked JOIN students USING (person_id)
    QUALIFY place = 1
)
SELECT pick, year(activity_date)::INTEGER AS edited_year, count(*) AS students,
    count(*) FILTER (last_edit > activity_date) AS passed_over
FROM picked
GROUP BY ALL
