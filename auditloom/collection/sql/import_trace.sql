-- The audit table once every batch of the trace has been imported.
SELECT
    row_number() OVER (ORDER BY batch_id, start_time, source_seq) AS id,
    batch_id,
    host_name,
    left(application_name, 100) AS application_name,
    left(login_name, 255) AS login_name,
    start_time,
    left(database_name, 50) AS database_name,
    database_id,
    left(text_data, 1000) AS text_data,
    start_time::DATE AS event_date
FROM accepted_events
