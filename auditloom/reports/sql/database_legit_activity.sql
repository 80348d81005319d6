-- The summary rows of orders_live that show real use.
SELECT '#LegitActions' AS result_set, *
FROM stored_summary
WHERE lower(rtrim(database_name, ' ')) = 'orders_live'
    AND lower(rtrim(host_name, ' ')) IN (SELECT host_name FROM legit_summary)
ORDER BY date_hour DESC
