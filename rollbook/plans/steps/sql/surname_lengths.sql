-- Measure each surname in Unicode code points.
SELECT person_id, last_name, length(last_name)::INTEGER AS code_points FROM clean_person_names
