-- Show for each student the sequence number, term or date of the row that each pick took.
SELECT
    s.person_id,
    (SELECT seq_no FROM latest_visas v WHERE v.person_id = s.person_id) AS visa,
    (SELECT activity_date FROM latest_schools h WHERE h.person_id = s.person_id) AS school,
    (SELECT term_code FROM clean_student_terms t WHERE t.person_id = s.person_id
        ORDER BY term_code DESC NULLS FIRST LIMIT 1) AS residency,
    (SELECT pr_seq_no FROM addresses_side_by_side a
        WHERE a.person_id = s.person_id) AS permanent_address,
    (SELECT ma_seq_no FROM addresses_side_by_side a
        WHERE a.person_id = s.person_id) AS mailing_address,
    (SELECT permanent_seq_no FROM phones_side_by_side p
        WHERE p.person_id = s.person_id) AS permanent_phone,
    (SELECT local_seq_no FROM phones_side_by_side p WHERE p.person_id = s.person_id) AS local_phone,
    (SELECT activity_date FROM latest_campus_emails e
        WHERE e.person_id = s.person_id) AS campus_email,
    (SELECT activity_date FROM latest_preferred_emails e
        WHERE e.person_id = s.person_id) AS preferred_email
FROM students s
