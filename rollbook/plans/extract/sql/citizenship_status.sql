-- Code each student's citizenship from their latest visa, or else from their own code.
SELECT person_id,
    if(visa_type = 'PR' AND expire_date > TIMESTAMP '2017-01-01', 2, citizenship) AS CitizenStatus
FROM students
LEFT JOIN latest_visas USING (person_id)
LEFT JOIN citizenship_recodes USING (person_id)
