-- List the phone rows that may be given out.
SELECT * FROM clean_phones WHERE coalesce(unlisted_ind, 'N') = 'N'
