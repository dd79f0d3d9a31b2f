-- Flag each line of the cohort list with 1 if its person is a veteran, otherwise 0.
SELECT *, (person_id IN (SELECT person_id FROM veteran_ids))::INTEGER AS veteran
FROM study_cohort
