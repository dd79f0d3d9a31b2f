-- Give each student's latest mailing address.
SELECT s.person_id, line1 AS MailLine1, nullif(concat(line2, line3), '') AS MailLine2,
    city AS MailCity, state_code AS MailState, zip AS MailZip
FROM students s
LEFT JOIN address_history_ranked a
    ON a.person_id = s.person_id AND addr_type = 'MA' AND recency_rank = 1
