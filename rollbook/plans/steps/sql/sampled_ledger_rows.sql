-- List the ledger rows of the persons in the cohort, however often they are listed.
SELECT * FROM clean_account_txns WHERE person_id IN (SELECT person_id FROM study_cohort)
