-- Submit only clean records, and hold back those of students with any issue.
SELECT StudentID, if(issues IS NULL, 'accepted', 'held') AS status, records, issues
FROM (SELECT person_id AS StudentID, count(*) AS records FROM demographics GROUP BY person_id)
LEFT JOIN (
    SELECT StudentID, string_agg(issue, ',' ORDER BY issue) AS issues
    FROM extract_audit
    GROUP BY StudentID
) USING (StudentID)
