-- Profile mail domains, to confirm the campus domain and reveal near misses of it.
SELECT
    domain,
    count(*) AS row_count,
    count(DISTINCT person_id) AS persons,
    count(DISTINCT person_id) FILTER (status_ind = 'A') AS active_persons,
    CASE
        WHEN domain = 'campus.example.edu' THEN 'campus'
        WHEN contains(domain, 'campus.example.edu') THEN 'near'
        ELSE 'other'
    END AS campus_match
FROM (SELECT *, string_split(lower(email), '@')[-1] AS domain FROM emails WHERE email LIKE '%@%')
WHERE domain <> ''
GROUP BY domain
