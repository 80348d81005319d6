-- Accepted events under the key that the summary gives them.
SELECT
    batch_id,
    start_time,
    date_trunc('hour', start_time) AS date_hour,
    lower(rtrim(left(database_name, 50), ' ')) AS database_name,
    lower(rtrim(left(host_name, 30), ' ')) AS host_name,
    coalesce(right(lower(rtrim(left(login_name, 255), ' ')), 40), '') AS login_name,
    coalesce(lower(rtrim(left(application_name, 100), ' ')), '') AS application_name
FROM accepted_events
