-- Keep every person's race codes flattened into one row of flags.
SELECT person_id, if(COLUMNS(r.* EXCLUDE (person_id)) IS NULL, NULL, 1) AS '\0', race_count
FROM race_descriptions r JOIN race_counts USING (person_id)
