-- Show how the citizenship counts shift if the visa cutoff is 1 January of other years.
WITH years AS (
    SELECT unnest(range(2015, 2023))::INTEGER AS cutoff_year
), statuses AS (
    SELECT cutoff_year, person_id,
        if(visa_type = 'PR' AND expire_date > make_date(cutoff_year, 1, 1), 2, citizenship)
            AS status
    FROM (SELECT person_id, unnest(range(2015, 2023)) AS cutoff_year FROM students)
    LEFT JOIN latest_visas USING (person_id)
    LEFT JOIN citizenship_recodes USING (person_id)
)
SELECT
    years.cutoff_year,
    count(person_id) FILTER (status = 2) AS permanent_residents,
    count(person_id) FILTER (status = 1) AS citizens,
    count(person_id) FILTER (status = 3) AS noncitizens,
    count(person_id) FILTER (status = -1) AS unknown_status,
    count(person_id) FILTER (status IS NULL) AS uncoded
FROM years LEFT JOIN statuses USING (cutoff_year)
GROUP BY years.cutoff_year
