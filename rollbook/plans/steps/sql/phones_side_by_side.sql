-- Set each person's latest listed local and permanent phone in one row.
SELECT
    person_id,
    l.seq_no AS local_seq_no,
    l.area_code AS local_area_code,
    l.phone_number AS local_phone_number,
    p.seq_no AS permanent_seq_no,
    p.area_code AS permanent_area_code,
    p.phone_number AS permanent_phone_number
FROM (SELECT * FROM latest_listed_phones WHERE phone_type = 'MA') l
FULL JOIN (SELECT * FROM latest_listed_phones WHERE phone_type = 'PR') p USING (person_id)
