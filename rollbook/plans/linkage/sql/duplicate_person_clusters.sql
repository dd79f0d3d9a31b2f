-- Group the ids that share a tax number or mailbox, so that no human is reported twice.
WITH RECURSIVE identifiers(person_id, identifier) AS (
    SELECT person_id, regexp_replace(ssn, '\D', '', 'g') AS number FROM person_bio
    WHERE length(number) = 9
    UNION
    SELECT person_id, lower(trim(email, ' ')) FROM emails WHERE contains(email, '@')
), telling AS (
    SELECT * FROM identifiers QUALIFY count(*) OVER (PARTITION BY identifier) <= 10
), links AS (
    SELECT DISTINCT a.person_id AS near, b.person_id AS far
    FROM telling a JOIN telling b USING (identifier)
), reachable(person_id, other) AS (
    SELECT person_id, person_id
    FROM (SELECT person_id FROM person_bio UNION SELECT person_id FROM emails)
    UNION
    SELECT person_id, far FROM reachable JOIN links ON near = other
)
SELECT person_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY person_id
