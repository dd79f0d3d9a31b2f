-- Match exemptions with the benefit certifications of the same term, whichever comes first.
SELECT DISTINCT txn_id, code AS cert_code, person_id, term_code, amount
FROM granted_exemptions JOIN veteran_certifications USING (person_id, term_code)
