-- Each posting of the ledger, once.
SELECT DISTINCT * FROM clean_account_txns
