-- The audit table of the older mode, which holds only the latest batch and no texts.
SELECT
    row_number() OVER (ORDER BY start_time, source_seq) AS id,
    host_name,
    left(application_name, 100) AS application_name,
    left(login_name, 255) AS login_name,
    start_time,
    left(database_name, 50) AS database_name,
    database_id
FROM accepted_events
WHERE batch_id = (SELECT max(batch_id) FROM trace_events)
