-- List the issues in each student's record, so that they can be fixed before submission.
WITH checks AS (
    SELECT
        person_id AS StudentID,
        count(*) > 1 AS duplicate_student,
        bool_or(StudyID IS NULL) AS missing_study_id,
        bool_or(GraduationYear IS NULL) AS missing_graduation_year,
        bool_or(Ethnicity = 1 AND coalesce(white, black, asian, americanindian, nativehaw) IS NULL)
            AS hispanic_without_race,
        bool_or(ResidentofState = -99) AS unmapped_residency
    FROM extract_fields
    GROUP BY person_id
)
SELECT StudentID, issue
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (StudentID)) INTO NAME issue VALUE holds)
WHERE holds
