-- Turn each person's term records into periods of unchanged residency.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY person_id ORDER BY term_code)
        - row_number() OVER (PARTITION BY person_id, residency_code ORDER BY term_code) AS run
    FROM term_records
), spells AS (
    SELECT person_id, residency_code, min(term_code) AS from_term, count(*) AS recorded_terms
    FROM runs
    GROUP BY person_id, residency_code, run
)
SELECT person_id, row_number() OVER in_order::INTEGER AS spell_no, residency_code, from_term,
    lead(from_term) OVER in_order AS until_term, recorded_terms
FROM spells
WINDOW in_order AS (PARTITION BY person_id ORDER BY from_term)
