-- The submission reads back as the extract's own records.
SELECT * FROM student_extract
