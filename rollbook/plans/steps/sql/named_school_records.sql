-- Put the school's name beside each school record; null for a code that has none.
SELECT h.*, l.description AS school_name
FROM clean_high_schools h
LEFT JOIN clean_code_labels l ON l.code_type = 'SCHOOL' AND l.code = h.school_code
