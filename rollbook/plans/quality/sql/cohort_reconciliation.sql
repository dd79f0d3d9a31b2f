-- Account for every sampled person, including those whom the extract drops or doubles.
WITH persons AS (
    SELECT
        person_id,
        count(*) AS listings,
        count(DISTINCT study_id) AS study_ids,
        bool_or(coalesce(holders > 1, false)) AS shares_study_id
    FROM study_cohort
    LEFT JOIN (
        SELECT study_id, count(DISTINCT person_id) AS holders FROM study_cohort GROUP BY study_id
    ) USING (study_id)
    GROUP BY person_id
), names AS (
    SELECT person_id, count(*) FILTER (change_ind IS NULL) AS in_use
    FROM clean_person_names
    GROUP BY person_id
)
SELECT
    persons.*,
    coalesce(in_use, 0) AS current_names,
    CASE
        WHEN in_use > 1 THEN 'exported_repeatedly'
        WHEN in_use = 1 THEN 'exported_once'
        WHEN in_use = 0 THEN 'only_superseded'
        ELSE 'no_name'
    END AS outcome,
    person_id IN (SELECT person_id FROM person_bio) AS has_bio
FROM persons LEFT JOIN names USING (person_id)
