-- Give each person's latest posting and their number of postings. Undated postings lose.
SELECT person_id, txn_id, detail_code, amount, term_code, activity_date,
    count(*) OVER (PARTITION BY person_id) AS postings
FROM postings
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY activity_date DESC, txn_id DESC) = 1
