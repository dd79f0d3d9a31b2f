-- Give each record's name, tax number, birth date, sex and marital status.
SELECT
    person_id,
    first_name AS Firstname,
    middle_name AS Middlename,
    last_name AS Lastname,
    name_suffix AS Suffix_,
    ssn AS SSN,
    birth_month AS DOB_month,
    birth_day AS DOB_day,
    birth_year AS DOB_year,
    coalesce(sex_status, -1) AS Sex,
    coalesce(marital_status, -1) AS MaritialStatus
FROM current_name_rows
JOIN students USING (person_id)
LEFT JOIN clean_person_bio USING (person_id)
LEFT JOIN birth_date_parts USING (person_id)
LEFT JOIN sex_and_marital_recodes USING (person_id)
