-- Count how many of the five races each person with a race entry reports.
SELECT person_id, (count(*) FILTER (code IN ('1', '2', '3', '4', '5')))::INTEGER AS race_count
FROM distinct_races
GROUP BY person_id
