-- Tell whether each visa outlasts the cutoff; null if it has no expiry.
SELECT person_id, seq_no, expire_date, expire_date > TIMESTAMP '2017-01-01' AS outlasts_cutoff
FROM clean_visas
