-- Count moves between states, to judge how quickly submitted addresses go stale.
WITH homes AS (
    SELECT person_id, seq_no, upper(max(state_code)) AS to_state
    FROM clean_addresses
    WHERE addr_type = 'PR' AND seq_no IS NOT NULL AND state_code IS NOT NULL
    GROUP BY person_id, seq_no
), steps AS (
    SELECT *, lag(to_state) OVER (PARTITION BY person_id ORDER BY seq_no) AS from_state FROM homes
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT person_id) AS persons
FROM steps
WHERE from_state <> to_state
GROUP BY from_state, to_state
