-- Give each student the study id from their first line in the cohort list.
SELECT person_id, first(study_id ORDER BY list_no) AS StudyID
FROM students JOIN study_cohort USING (person_id)
GROUP BY person_id
