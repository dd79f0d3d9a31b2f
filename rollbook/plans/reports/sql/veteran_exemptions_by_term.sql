-- Total the veteran exemptions per term, with first-time recipients and a running total.
WITH exemptions AS (
    SELECT *, min(term_code) FILTER (amount > 0) OVER (PARTITION BY person_id) AS first_term
    FROM postings
    WHERE detail_code = 'EX21' AND term_code IS NOT NULL
)
SELECT
    term_code,
    count(*) AS postings,
    count(DISTINCT person_id) FILTER (amount > 0) AS recipients,
    count(DISTINCT person_id) FILTER (term_code = first_term) AS new_recipients,
    sum(greatest(amount, 0))::DECIMAL(22, 2) AS granted,
    sum(least(amount, 0))::DECIMAL(22, 2) AS reversed,
    sum(coalesce(sum(amount), 0)) OVER (ORDER BY term_code)::DECIMAL(22, 2) AS running_net
FROM exemptions
GROUP BY term_code
