-- Each person's latest school record, with the school's name.
SELECT *
FROM named_school_records
QUALIFY row_number() OVER (
    PARTITION BY person_id
    ORDER BY activity_date DESC NULLS FIRST, school_code DESC, graduation_date DESC, admit_code DESC
) = 1
