-- Accepted events with their hour, and their names cut to the audit's widths and folded.
SELECT
    batch_id,
    date_trunc('hour', start_time) AS date_hour,
    lower(rtrim(left(database_name, 50), ' ')) AS database_name,
    lower(rtrim(host_name, ' ')) AS host_name,
    lower(rtrim(left(login_name, 255), ' ')) AS login_name,
    lower(rtrim(left(application_name, 100), ' ')) AS application_name
FROM accepted_events
