-- Tabulate the coded fields, so that their distributions can be looked over.
WITH coded AS (
    SELECT coalesce(COLUMNS([
        'Sex', 'MaritialStatus', 'CitizenStatus', 'VeteranStatus', 'HighSchoolType',
        'GraduationYear', 'Ethnicity', 'white', 'black', 'asian', 'americanindian', 'nativehaw',
        'ResidentofState'
    ])::VARCHAR, 'blank') AS '\0'
    FROM extract_fields
)
SELECT field, code, count(*) AS records, count(*) / (SELECT count(*) FROM coded) AS share
FROM (UNPIVOT coded ON COLUMNS(*) INTO NAME field VALUE code)
GROUP BY field, code
