-- The address file reads back as the cleaned addresses.
SELECT * FROM clean_addresses
