-- Find students flagged as veterans by exemptions that were reversed in full.
SELECT
    person_id,
    (sum(amount) FILTER (amount > 0))::DECIMAL(22, 2) AS granted,
    sum(amount)::DECIMAL(22, 2) AS net_amount,
    bool_or(by_certification OR by_attribute) AS other_evidence
FROM postings
JOIN students USING (person_id)
JOIN veteran_evidence USING (person_id)
WHERE detail_code = 'EX21'
GROUP BY person_id
HAVING granted > 0 AND net_amount <= 0
