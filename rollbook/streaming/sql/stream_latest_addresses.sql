-- Keep every person's latest permanent and mailing address current.
SELECT * EXCLUDE (recency_rank)
FROM address_history_ranked
WHERE addr_type IN ('PR', 'MA') AND recency_rank = 1
