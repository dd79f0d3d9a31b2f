-- Number the versions of each person's addresses of one type, newest first.
SELECT
    person_id,
    addr_type,
    row_number() OVER (
        PARTITION BY person_id, addr_type
        ORDER BY seq_no DESC NULLS FIRST, line1 DESC, line2 DESC, line3 DESC, city DESC,
            state_code DESC, zip DESC, nation_code DESC
    )::INTEGER AS recency_rank,
    seq_no, line1, line2, line3, city, state_code, zip, nation_code
FROM clean_addresses
