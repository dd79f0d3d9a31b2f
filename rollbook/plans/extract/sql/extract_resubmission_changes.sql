-- List the fields that changed since the submission for a census date.
WITH old AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM build_extract_at_census)
    UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (StudentID))))
), new AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM build_extract)
    UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (StudentID))))
)
SELECT StudentID::BIGINT AS StudentID, field, old_value, new_value
FROM (SELECT DISTINCT * FROM old) JOIN (SELECT DISTINCT * FROM new) USING (StudentID, field)
WHERE field NOT IN ('Firstname', 'Middlename', 'Lastname') AND old_value IS DISTINCT FROM new_value
