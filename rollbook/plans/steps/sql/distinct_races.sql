-- List each person's race codes, each once.
SELECT DISTINCT person_id, code FROM clean_person_codes WHERE code_type = 'RACE'
