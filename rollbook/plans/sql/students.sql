-- The sampled persons who have a current name.
SELECT DISTINCT person_id
FROM clean_person_names
WHERE change_ind IS NULL AND person_id IN (SELECT person_id FROM study_cohort)
