-- Flag each student who has an exemption, a certification or the veteran attribute.
SELECT person_id, (person_id IN (SELECT person_id FROM veteran_ids))::INTEGER AS VeteranStatus
FROM students
