-- The streamed audit table apart from its cycle numbers, which depend on when files arrive.
SELECT
    source_seq,
    batch_id,
    host_name,
    left(application_name, 100) AS application_name,
    left(login_name, 255) AS login_name,
    start_time,
    left(database_name, 50) AS database_name,
    database_id,
    left(text_data, 1000) AS text_data
FROM accepted_events
