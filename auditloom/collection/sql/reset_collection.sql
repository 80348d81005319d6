-- The summary of a store that was reset before it collected the latest batch.
SELECT
    date_hour, database_name, host_name, login_name, application_name,
    count(*) AS hits, 1::BIGINT AS last_batch_id
FROM keyed_events
WHERE batch_id = (SELECT max(batch_id) FROM trace_events)
GROUP BY ALL
