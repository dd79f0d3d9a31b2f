-- Join each phone's area code and number, skipping one that is missing.
SELECT person_id, area_code, phone_number,
    nullif(concat(area_code, phone_number), '') AS full_number
FROM clean_phones
