-- Flag the street lines that each address has with 1, and the others with null.
SELECT person_id, addr_type, seq_no,
    if(line1 IS NULL, NULL, 1) AS has_line1,
    if(line2 IS NULL, NULL, 1) AS has_line2,
    if(line3 IS NULL, NULL, 1) AS has_line3
FROM clean_addresses
