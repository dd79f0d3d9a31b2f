-- Split each term's postings by the residency that the person had in that term.
SELECT
    p.term_code,
    coalesce(r.residency, -1) AS residency,
    count(*) AS postings,
    count(DISTINCT p.person_id) AS persons,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_amount,
    coalesce(sum(amount) FILTER (detail_code = 'EX21'), 0)::DECIMAL(22, 2) AS exemption_amount
FROM postings p
ASOF LEFT JOIN term_records r ON p.person_id = r.person_id AND p.term_code >= r.term_code
WHERE p.term_code IS NOT NULL
GROUP BY ALL
