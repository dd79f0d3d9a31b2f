-- Give each student's latest permanent address.
SELECT s.person_id, line1 AS PermLine1, nullif(concat(line2, line3), '') AS PermLine2,
    city AS PermCity, state_code AS PermState, zip AS SPRADDR_ZIP, nation_code AS SPRADDR_NATN_CODE
FROM students s
LEFT JOIN address_history_ranked a
    ON a.person_id = s.person_id AND addr_type = 'PR' AND recency_rank = 1
