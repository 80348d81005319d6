-- The accepted events counted per summary key.
SELECT date_hour, database_name, host_name, login_name, application_name, count(*) AS hits
FROM keyed_events
GROUP BY ALL
