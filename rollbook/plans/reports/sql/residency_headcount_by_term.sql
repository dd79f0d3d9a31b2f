-- Count students by the residency in effect in each term.
WITH periods AS (
    SELECT residency, term_code AS from_term,
        lead(term_code) OVER (PARTITION BY person_id ORDER BY term_code) AS until_term
    FROM term_records JOIN students USING (person_id)
)
SELECT
    term_code,
    count(*) FILTER (residency = 1) AS in_state,
    count(*) FILTER (residency = 0) AS out_of_state,
    count(*) FILTER (residency = -1) AS missing,
    count(*) FILTER (residency = -99) AS unmapped
FROM (SELECT DISTINCT term_code FROM term_records)
LEFT JOIN periods ON from_term <= term_code AND coalesce(term_code < until_term, true)
GROUP BY term_code
