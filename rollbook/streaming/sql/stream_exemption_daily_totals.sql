-- Keep the daily totals of veteran exemptions right as postings arrive late or twice.
SELECT
    effective_date::DATE AS effective_day,
    count(*) AS postings,
    sum(greatest(amount, 0))::DECIMAL(22, 2) AS granted,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS net_amount,
    count(*) FILTER (activity_date > effective_date + INTERVAL 168 HOUR) AS late_postings
FROM postings
WHERE detail_code = 'EX21' AND effective_date IS NOT NULL
GROUP BY effective_day
