-- Spread the descriptions of each person's race codes over one column per code.
SELECT
    person_id,
    max(description) FILTER (code = '0') AS unknown_race,
    max(description) FILTER (code = '1') AS americanindian,
    max(description) FILTER (code = '2') AS asian,
    max(description) FILTER (code = '3') AS black,
    max(description) FILTER (code = '4') AS nativehaw,
    max(description) FILTER (code = '5') AS white,
    max(description) FILTER (code = '6') AS international
FROM distinct_person_codes
WHERE code_type = 'RACE' AND code IN ('0', '1', '2', '3', '4', '5', '6')
GROUP BY person_id
