-- Give each student a Hispanic indicator and five race flags.
SELECT s.person_id, hispanic AS Ethnicity, white, black, asian, americanindian, nativehaw
FROM students s
LEFT JOIN ethnicity_recodes bio ON bio.person_id = s.person_id
LEFT JOIN stream_race_flags flags ON flags.person_id = bio.person_id
