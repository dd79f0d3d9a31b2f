-- List the mail addresses that are both active and preferred.
SELECT * FROM clean_emails WHERE status_ind = 'A' AND preferred_ind = 'Y'
