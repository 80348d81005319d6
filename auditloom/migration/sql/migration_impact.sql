-- The databases that each moving host used in the past year.
SELECT
    source_host, target_host, database_name,
    count(DISTINCT login_name) AS logins, sum(hits)::BIGINT AS hits, max(date_hour) AS last_access
FROM recent_use
JOIN host_moves ON source_host = host_name
GROUP BY ALL
