-- All summary rows of orders_live.
SELECT '#TransSummary' AS result_set, *
FROM stored_summary
WHERE lower(rtrim(database_name, ' ')) = 'orders_live'
ORDER BY date_hour DESC
