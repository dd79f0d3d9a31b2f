-- Add each student to a roster once, when the first evidence arrives on either feed.
SELECT person_id, StudyID AS study_id FROM study_id_crosswalk JOIN veteran_ids USING (person_id)
