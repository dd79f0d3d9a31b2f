-- List the name rows that have not been superseded.
SELECT * FROM clean_person_names WHERE change_ind IS NULL
