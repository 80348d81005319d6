-- Accesses per hour, database and application.
SELECT
    date_hour AS window_start,
    date_hour + INTERVAL 1 HOUR AS window_end,
    database_name,
    application_name,
    count(*) AS hits
FROM keyed_events
GROUP BY ALL
