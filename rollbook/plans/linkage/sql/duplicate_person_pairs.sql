-- Find all pairs of ids with the same birthday, one equal name and one nearly equal name.
WITH names AS (
    SELECT DISTINCT person_id, ssn, birth_date::DATE AS birthday,
        lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS surname
    FROM current_name_rows JOIN clean_person_bio USING (person_id)
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
), compared AS (
    SELECT
        a.person_id AS person_a,
        b.person_id AS person_b,
        coalesce(a.ssn = b.ssn, false) AS same_ssn,
        if(a.given = b.given, a.surname, a.given) AS text_a,
        if(a.given = b.given, b.surname, b.given) AS text_b,
        -- levenshtein counts bytes, so each code point of the pair is given a byte of its own.
        array_to_string(list_sort(list_distinct(string_split(text_a || text_b, ''))), '')
            AS letters,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM names a JOIN names b ON a.birthday = b.birthday AND a.person_id < b.person_id
    WHERE a.given = b.given OR a.surname = b.surname
)
SELECT
    person_a,
    person_b,
    min(levenshtein(translate(text_a, letters, bytes), translate(text_b, letters, bytes)))::INTEGER
        AS edits,
    same_ssn
FROM compared
GROUP BY person_a, person_b, same_ssn
HAVING edits <= 2
