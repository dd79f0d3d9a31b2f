-- Collapse repeated race, veteran and attribute entries to one labelled row each.
SELECT person_id, code_type, code, description,
    count(*) AS entries, min(term_code) AS first_term, max(term_code) AS last_term
FROM clean_person_codes LEFT JOIN clean_code_labels USING (code_type, code)
WHERE code IS NOT NULL
GROUP BY ALL
