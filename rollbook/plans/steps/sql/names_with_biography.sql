-- Put the biographical record beside each name row; nulls for a person who has none.
SELECT * FROM clean_person_names LEFT JOIN clean_person_bio USING (person_id)
