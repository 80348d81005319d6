-- The real use of the year before 2025-01-10.
SELECT * FROM legit_summary WHERE date_hour > TIMESTAMP '2024-01-10'
