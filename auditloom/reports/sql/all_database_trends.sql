-- The daily hits of every user database from 2024-01-10 to 2025-01-10.
SELECT listed.database_name, date_hour::DATE AS event_date, sum(hits)::BIGINT AS hits
FROM db_catalog AS listed
LEFT JOIN folded_summary AS used ON used.database_name = lower(rtrim(listed.database_name, ' '))
WHERE database_id > 4 AND (date_hour IS NULL OR date_hour BETWEEN '2024-01-10' AND '2025-01-10')
GROUP BY ALL
