-- Each person's latest phone of each type that is not unlisted.
SELECT *, nullif(concat(area_code, phone_number), '') AS full_number
FROM listed_phones
QUALIFY row_number() OVER (
    PARTITION BY person_id, phone_type
    ORDER BY seq_no DESC NULLS FIRST, area_code DESC, phone_number DESC
) = 1
