-- The sessions of each login on each host, split at pauses of more than 30 minutes.
WITH
    marked AS (
        SELECT *, start_time - lag(start_time) OVER client > INTERVAL 30 MINUTE AS after_pause
        FROM (
            SELECT host_name, coalesce(login_name, '') AS login_name, start_time FROM folded_events
        )
        WINDOW client AS (PARTITION BY host_name, login_name ORDER BY start_time)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER client AS session_no
        FROM marked
        WINDOW client AS (PARTITION BY host_name, login_name ORDER BY start_time)
    )
SELECT
    host_name,
    login_name,
    min(start_time) AS session_start,
    max(start_time) AS session_end,
    count(*) AS event_count
FROM numbered
GROUP BY host_name, login_name, session_no
