-- Accepted events with their whole names folded.
SELECT * REPLACE (
    lower(rtrim(database_name, ' ')) AS database_name,
    lower(rtrim(host_name, ' ')) AS host_name,
    lower(rtrim(login_name, ' ')) AS login_name,
    lower(rtrim(application_name, ' ')) AS application_name
)
FROM accepted_events
