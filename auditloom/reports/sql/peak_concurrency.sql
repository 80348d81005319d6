-- The most sessions active at once on each database. At equal times, starts come before ends.
WITH
    instants AS (
        SELECT
            database_name,
            start_time,
            start_time - lag(start_time) OVER client > INTERVAL 30 MINUTE IS NOT FALSE AS opens,
            lead(start_time) OVER client - start_time > INTERVAL 30 MINUTE IS NOT FALSE AS closes
        FROM (
            SELECT DISTINCT database_name, host_name, login_name, spid, start_time
            FROM folded_events
        )
        WINDOW client AS (
            PARTITION BY database_name, host_name, login_name, spid ORDER BY start_time
        )
    ),
    sweep AS (
        SELECT
            *, sum(step) OVER (PARTITION BY database_name ORDER BY start_time, step DESC) AS active
        FROM (
            SELECT database_name, start_time, 1 AS step FROM instants WHERE opens
            UNION ALL
            SELECT database_name, start_time, -1 FROM instants WHERE closes
        )
    )
SELECT
    database_name,
    count(*) FILTER (step = 1) AS session_count,
    max(active)::BIGINT AS peak_sessions,
    first(start_time ORDER BY active DESC, start_time) AS peak_time
FROM sweep
GROUP BY ALL
