-- Build the extract as the comma-separated record of each StudentID.
SELECT
    StudentID,
    array_to_string(
        [
            if(
                regexp_matches(field, '[,"\r\n]'),
                '"' || replace(field, '"', '""') || '"',
                coalesce(field, '')
            )
            FOR field IN fields
        ],
        ','
    ) AS record
FROM (SELECT StudentID, [unpack(COLUMNS(*)::VARCHAR)] AS fields FROM build_extract)
