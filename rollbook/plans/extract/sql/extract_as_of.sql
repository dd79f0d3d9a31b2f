-- Build the records as they stood on a census date.
SELECT * FROM student_extract_at_census
