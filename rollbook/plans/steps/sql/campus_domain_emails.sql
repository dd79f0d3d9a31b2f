-- List the mail addresses in the campus domain, whatever their case or status.
SELECT * FROM clean_emails WHERE ends_with(lower(email), '@campus.example.edu')
