-- The stored summary with its names folded, row for row.
SELECT
    date_hour,
    lower(rtrim(database_name, ' ')) AS database_name,
    lower(rtrim(host_name, ' ')) AS host_name,
    lower(rtrim(login_name, ' ')) AS login_name,
    lower(rtrim(application_name, ' ')) AS application_name,
    hits
FROM stored_summary
