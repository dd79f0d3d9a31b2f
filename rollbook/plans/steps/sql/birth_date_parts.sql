-- Split each birth date into month, day and year.
SELECT person_id, birth_date,
    month(birth_date)::INTEGER AS birth_month,
    day(birth_date)::INTEGER AS birth_day,
    year(birth_date)::INTEGER AS birth_year
FROM clean_person_bio
