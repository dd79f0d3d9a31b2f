-- List all veterans, sampled or not, with the sources that vouch for each.
WITH evidence(person_id, activity_date, kind) AS (
    SELECT person_id, activity_date, 'exemption' FROM granted_exemptions
    UNION ALL
    SELECT person_id, activity_date, 'certification' FROM veteran_certifications
    UNION ALL
    SELECT person_id, activity_date, 'attribute' FROM clean_person_codes
    WHERE code_type = 'ATTRIBUTE' AND code = 'VFOR'
)
SELECT
    person_id,
    bool_or(kind = 'exemption') AS by_exemption,
    bool_or(kind = 'certification') AS by_certification,
    bool_or(kind = 'attribute') AS by_attribute,
    min(activity_date) AS first_seen,
    max(activity_date) AS last_seen
FROM evidence
GROUP BY person_id
