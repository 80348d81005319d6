-- Each access path's last use, and what the trace did to it.
SELECT
    database_name, host_name, login_name, application_name,
    greatest(stored_hour, traced_hour) AS last_access,
    CASE
        WHEN stored_hour IS NULL THEN 'inserted'
        WHEN traced_hour > stored_hour THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM (
    SELECT database_name, host_name, login_name, application_name, max(date_hour) AS stored_hour
    FROM folded_summary
    GROUP BY ALL
)
FULL JOIN (
    SELECT database_name, host_name, login_name, application_name, max(date_hour) AS traced_hour
    FROM keyed_events
    GROUP BY ALL
) USING (database_name, host_name, login_name, application_name)
