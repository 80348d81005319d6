-- The legacy insert: count, then shorten the names, then keep the distinct rows.
SELECT DISTINCT
    date_hour,
    database_name,
    lower(rtrim(left(host_name, 30), ' ')) AS host_name,
    coalesce(right(login_name, 40), '') AS login_name,
    coalesce(application_name, '') AS application_name,
    hits
FROM (
    SELECT date_hour, database_name, host_name, login_name, application_name, count(*) AS hits
    FROM audited_events
    GROUP BY ALL
)
