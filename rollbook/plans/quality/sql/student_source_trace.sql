-- List every history row of each student, with whether the record used it or why not.
WITH history_rows AS (
    SELECT person_id, 'person_names' AS table_name, activity_date,
        [first_name, middle_name, last_name, change_ind] AS fields,
        change_ind IS NULL AS counts, []::VARCHAR[] AS picks,
        NULL::BIGINT AS number, NULL::VARCHAR AS label, NULL::VARCHAR[] AS ties
    FROM clean_person_names
    UNION ALL
    SELECT person_id, 'account_txns', activity_date,
        [txn_id::VARCHAR, detail_code, amount::VARCHAR, term_code, left(effective_date::VARCHAR, 19)],
        detail_code = 'EX21' AND amount > 0, [], NULL, NULL, NULL
    FROM clean_account_txns
    UNION ALL
    SELECT person_id, 'person_codes', activity_date, [code_type, code, term_code],
        CASE code_type
            WHEN 'VETERAN' THEN code IN ('0', '1', '2', '4', '6', '7', '9', 'P')
            WHEN 'ATTRIBUTE' THEN code = 'VFOR'
            WHEN 'RACE' THEN code IN ('1', '2', '3', '4', '5') AND description IS NOT NULL
                AND person_id IN (SELECT person_id FROM person_bio)
        END, [], NULL, NULL, NULL
    FROM clean_person_codes LEFT JOIN clean_code_labels USING (code_type, code)
    UNION ALL
    SELECT person_id, 'visas', activity_date,
        [seq_no::VARCHAR, visa_type, left(expire_date::VARCHAR, 19)],
        false, ['visa'], seq_no, NULL, [visa_type, expire_date::VARCHAR]
    FROM clean_visas
    UNION ALL
    SELECT person_id, 'high_schools', activity_date,
        [school_code, left(graduation_date::VARCHAR, 19), diploma_code, admit_code],
        false, ['school'], epoch_us(activity_date), NULL,
        [school_code, graduation_date::VARCHAR, admit_code]
    FROM clean_high_schools
    UNION ALL
    SELECT person_id, 'student_terms', activity_date, [term_code, residency_code],
        false, ['term'], NULL, term_code, [residency_code]
    FROM clean_student_terms
    UNION ALL
    SELECT person_id, 'addresses', activity_date,
        [addr_type, seq_no::VARCHAR, line1, line2, line3, city, state_code, zip, county_code, nation_code],
        false, if(addr_type IN ('PR', 'MA'), [addr_type], []), seq_no, NULL,
        [line1, line2, line3, city, state_code, zip, if(addr_type = 'PR', nation_code, NULL)]
    FROM clean_addresses
    UNION ALL
    SELECT person_id, 'phones', activity_date,
        [phone_type, seq_no::VARCHAR, area_code, phone_number, unlisted_ind, phone_ext, country_code],
        false, if(phone_type IN ('PR', 'MA') AND coalesce(unlisted_ind, 'N') = 'N', [phone_type], []),
        seq_no, NULL, [area_code, phone_number]
    FROM clean_phones
    UNION ALL
    SELECT person_id, 'emails', activity_date, [email, status_ind, preferred_ind], false,
        if(status_ind = 'A' AND lower(email) LIKE '%@campus.example.edu', ['campus'], [])
            || if(status_ind = 'A' AND preferred_ind = 'Y', ['preferred'], []),
        epoch_us(activity_date), NULL, [email]
    FROM clean_emails
), numbered_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, [coalesce(tie, '') FOR tie IN ties] AS tie_order
    FROM history_rows SEMI JOIN students USING (person_id)
), standings AS (
    SELECT row_id,
        rank() OVER (rivals ORDER BY number DESC NULLS FIRST, label DESC NULLS FIRST) = 1 AS tied,
        rank() OVER (
            rivals ORDER BY number DESC NULLS FIRST, label DESC NULLS FIRST, tie_order DESC
        ) = 1 AS won
    FROM (SELECT *, unnest(picks) AS pick FROM numbered_rows)
    WINDOW rivals AS (PARTITION BY person_id, table_name, pick)
)
SELECT person_id, table_name, activity_date,
    array_to_string([
        if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
        FOR field IN fields
    ], ',') AS source_row,
    CASE
        WHEN counts OR bool_or(won) THEN 'used'
        WHEN bool_or(tied) THEN 'lost_tie'
        WHEN count(tied) > 0 THEN 'outranked'
        ELSE 'ineligible'
    END AS verdict
FROM numbered_rows LEFT JOIN standings USING (row_id)
GROUP BY row_id, person_id, table_name, activity_date, fields, counts
