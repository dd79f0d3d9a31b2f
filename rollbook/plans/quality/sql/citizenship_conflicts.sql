-- List students whose visas and own citizenship code disagree, or whose residence is missed.
WITH cases AS (
    SELECT person_id, citizen_code, visa_type, expire_date,
        CitizenStatus IS NOT DISTINCT FROM 2 AS resident
    FROM citizenship_status
    LEFT JOIN clean_person_bio USING (person_id)
    LEFT JOIN latest_visas USING (person_id)
)
SELECT person_id, 'citizen_with_resident_visa' AS conflict FROM cases
WHERE resident AND citizen_code = 'Y'
UNION ALL
SELECT person_id, 'resident_visa_hidden' FROM cases
WHERE NOT resident AND person_id IN (
    SELECT person_id FROM visas WHERE visa_type = 'PR' AND expire_date > TIMESTAMP '2017-01-01'
)
UNION ALL
SELECT person_id, 'resident_visa_undated' FROM cases
WHERE visa_type = 'PR' AND expire_date IS NULL
UNION ALL
SELECT person_id, 'noncitizen_without_visa' FROM cases
WHERE citizen_code = 'N' AND person_id NOT IN (SELECT person_id FROM visas)
