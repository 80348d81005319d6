-- Calls per hour and client in the latest batch, from every host.
SELECT date_hour, database_name, host_name, login_name, application_name, count(*) AS calls
FROM audited_events
WHERE batch_id = (SELECT max(batch_id) FROM trace_events)
GROUP BY ALL
