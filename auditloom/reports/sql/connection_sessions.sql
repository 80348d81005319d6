-- The sessions of each connection, split at pauses of more than 30 minutes.
WITH
    marked AS (
        SELECT *, start_time - lag(start_time) OVER connection > INTERVAL 30 MINUTE AS after_pause
        FROM folded_events
        WINDOW connection AS (PARTITION BY host_name, login_name, spid ORDER BY start_time)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER connection AS session_no
        FROM marked
        WINDOW connection AS (PARTITION BY host_name, login_name, spid ORDER BY start_time)
    )
SELECT
    host_name, login_name, spid,
    min(start_time) AS session_start,
    max(start_time) AS session_end,
    count(*) AS event_count,
    count(DISTINCT database_name) AS database_count
FROM numbered
GROUP BY host_name, login_name, spid, session_no
