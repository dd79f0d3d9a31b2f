-- Number each person's visas, newest first.
SELECT person_id, seq_no, visa_type, expire_date,
    row_number() OVER (
        PARTITION BY person_id ORDER BY seq_no DESC NULLS FIRST, visa_type DESC, expire_date DESC
    ) AS recency_rank
FROM clean_visas
