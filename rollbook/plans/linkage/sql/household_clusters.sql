-- Group the persons who share, or once shared, a permanent address or a listed phone.
WITH RECURSIVE identifiers(person_id, identifier) AS (
    SELECT person_id, [lower(trim(line1, ' ')), left(zip, 5)]
    FROM clean_addresses
    WHERE addr_type = 'PR' AND zip IS NOT NULL AND regexp_matches(line1, '\d')
    UNION
    SELECT person_id, [regexp_replace(concat(area_code, phone_number), '\D', '', 'g')] AS number
    FROM listed_phones
    WHERE phone_type = 'PR' AND length(number[1]) = 10
), telling AS (
    SELECT * FROM identifiers QUALIFY count(*) OVER (PARTITION BY identifier) <= 10
), links AS (
    SELECT DISTINCT a.person_id AS near, b.person_id AS far
    FROM telling a JOIN telling b USING (identifier)
), reachable(person_id, other) AS (
    SELECT person_id, person_id
    FROM (SELECT person_id FROM addresses UNION SELECT person_id FROM phones)
    UNION
    SELECT person_id, far FROM reachable JOIN links ON near = other
)
SELECT person_id, min(other) AS household_id, count(*) AS household_size
FROM reachable
GROUP BY person_id
