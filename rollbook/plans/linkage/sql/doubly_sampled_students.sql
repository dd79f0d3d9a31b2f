-- List the students whom the submission would report more than once, under different ids.
SELECT cluster_id, person_id, StudyID AS study_id,
    count(*) OVER (PARTITION BY cluster_id) AS sampled_ids
FROM study_id_crosswalk JOIN duplicate_person_clusters USING (person_id)
QUALIFY sampled_ids > 1
