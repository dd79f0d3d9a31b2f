-- Classify every term record as in state, out of state, missing or unmapped.
SELECT person_id, term_code, residency_code,
    coalesce(status, if(residency_code IS NULL, -1, -99)) AS residency
FROM clean_student_terms
-- The local residency codes: in state (1), then out of state (0).
LEFT JOIN (VALUES ('1', 1), ('B', 1), ('6', 0), ('M', 0), ('2', 0)) codes(residency_code, status)
    USING (residency_code)
