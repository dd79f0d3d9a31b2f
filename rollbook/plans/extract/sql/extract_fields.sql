-- The fields of each record that come from data.
SELECT *
FROM study_id_crosswalk
JOIN demographics USING (person_id)
JOIN citizenship_status USING (person_id)
JOIN veteran_status USING (person_id)
JOIN high_school_status USING (person_id)
JOIN race_ethnicity_flags USING (person_id)
JOIN permanent_address USING (person_id)
JOIN state_residency USING (person_id)
JOIN mailing_address USING (person_id)
JOIN local_phone USING (person_id)
JOIN permanent_phone USING (person_id)
JOIN campus_email USING (person_id)
JOIN preferred_email USING (person_id)
