-- Pick each person's latest visa.
SELECT person_id, seq_no, visa_type, expire_date FROM visa_history_ranked WHERE recency_rank = 1
