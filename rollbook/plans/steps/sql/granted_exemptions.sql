-- List the ledger rows that grant a veteran exemption of more than zero.
SELECT * FROM clean_account_txns WHERE detail_code = 'EX21' AND amount > 0
