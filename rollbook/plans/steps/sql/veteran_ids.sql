-- List every person for whom any source holds evidence of being a veteran, once.
SELECT person_id FROM veteran_evidence
