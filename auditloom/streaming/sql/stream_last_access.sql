-- Each access path's first and last hour, total hits and busiest hour.
SELECT
    database_name, host_name, login_name, application_name,
    min(date_hour) AS first_access,
    max(date_hour) AS last_access,
    sum(hits)::BIGINT AS total_hits,
    max(hits) AS peak_hourly_hits
FROM (
    SELECT date_hour, database_name, host_name, login_name, application_name, count(*) AS hits
    FROM keyed_events
    GROUP BY ALL
)
GROUP BY ALL
