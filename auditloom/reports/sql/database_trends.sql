-- The daily hits of orders_live from 2024-01-05 to 2024-04-20.
SELECT
    listed.database_name, strftime(date_hour, '%m/%d/%y') AS fixed_date, sum(hits)::BIGINT AS hits
FROM db_catalog AS listed
LEFT JOIN folded_summary AS used ON used.database_name = lower(rtrim(listed.database_name, ' '))
WHERE lower(rtrim(listed.database_name, ' ')) = 'orders_live'
    AND (date_hour IS NULL OR date_hour BETWEEN '2024-01-05' AND '2024-04-20')
GROUP BY ALL
