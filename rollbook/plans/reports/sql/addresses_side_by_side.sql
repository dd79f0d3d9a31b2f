-- Set each person's latest permanent, mailing and billing address in one directory row.
WITH newest AS (SELECT * FROM address_history_ranked WHERE recency_rank = 1)
SELECT
    person_id,
    pr.seq_no AS pr_seq_no, pr.line1 AS pr_line1, pr.city AS pr_city,
    pr.state_code AS pr_state_code, pr.zip AS pr_zip,
    ma.seq_no AS ma_seq_no, ma.line1 AS ma_line1, ma.city AS ma_city,
    ma.state_code AS ma_state_code, ma.zip AS ma_zip,
    bi.seq_no AS bi_seq_no, bi.line1 AS bi_line1, bi.city AS bi_city,
    bi.state_code AS bi_state_code, bi.zip AS bi_zip
FROM (SELECT * FROM newest WHERE addr_type = 'PR') pr
FULL JOIN (SELECT * FROM newest WHERE addr_type = 'MA') ma USING (person_id)
FULL JOIN (SELECT * FROM newest WHERE addr_type = 'BI') bi USING (person_id)
