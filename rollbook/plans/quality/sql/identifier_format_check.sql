-- Find persons with a malformed tax number, ZIP code, phone number or mail address.
WITH checked(field, person_id, value, good) AS (
    SELECT 'ssn', person_id, ssn, regexp_full_match(ssn, '\d{9}') FROM clean_person_bio
    UNION
    SELECT 'zip', person_id, zip, regexp_full_match(zip, '\d{5}|\d{5}-\d{4}')
    FROM clean_addresses
    WHERE coalesce(nation_code, 'US') = 'US'
    UNION
    SELECT 'phone', person_id, full_number, regexp_full_match(full_number, '\d{10}')
    FROM joined_phone_numbers
    UNION
    SELECT 'email', person_id, email,
        regexp_full_match(email, '[^@]+@[^@]+') AND NOT regexp_matches(email, '[ \t\r\n]')
    FROM clean_emails
)
SELECT field, person_id,
    count(*) FILTER (NOT good) AS bad_values,
    count(*) FILTER (good) AS good_values
FROM checked
GROUP BY field, person_id
HAVING bad_values > 0
