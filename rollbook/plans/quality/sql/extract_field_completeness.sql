-- Report how often each field is blank, coded as missing or unmapped, and how wide it gets.
WITH measures AS (
    SELECT {
        records: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        is_code: typeof(max(COLUMNS(*))) = 'INTEGER',
        missing: count(nullif(COLUMNS(*)::VARCHAR = '-1', false)),
        unmapped: count(nullif(COLUMNS(*)::VARCHAR = '-99', false)),
        max_length: max(length(COLUMNS(*)::VARCHAR))::INTEGER
    } AS '\0'
    FROM build_extract
), fields AS (
    SELECT
        unnest(range(1, 81))::INTEGER AS field_no,
        unnest([unpack(alias(COLUMNS(*)))]) AS field,
        unnest([unpack(COLUMNS(*))], recursive := true)
    FROM measures
)
SELECT field_no, field, records, null_count,
    if(is_code, missing, 0) AS missing_count, if(is_code, unmapped, 0) AS unmapped_count, max_length
FROM fields
