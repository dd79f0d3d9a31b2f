-- Show the addresses as every job reads them: checked, and with empty strings made null.
SELECT * FROM clean_addresses
