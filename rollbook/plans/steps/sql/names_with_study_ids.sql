-- Put the study id beside each name row; null for a person who is not listed.
SELECT *
FROM clean_person_names
LEFT JOIN (
    SELECT person_id, study_id
    FROM study_cohort
    QUALIFY list_no = min(list_no) OVER (PARTITION BY person_id)
) USING (person_id)
