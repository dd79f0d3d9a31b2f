-- List the benefit certifications whose code counts as evidence of being a veteran.
SELECT *
FROM clean_person_codes
WHERE code_type = 'VETERAN' AND code IN ('0', '1', '2', '4', '6', '7', '9', 'P')
