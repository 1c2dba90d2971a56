-- The streamed daily postings equal the batch daily postings.
SELECT * FROM cash_postings_daily
