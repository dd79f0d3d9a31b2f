-- One residency record per person and term.
SELECT *
FROM residency_recodes
WHERE term_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id, term_code ORDER BY residency_code DESC) = 1
