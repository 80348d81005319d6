-- The activity of logins that are disabled somewhere and enabled nowhere.
SELECT
    login_name, database_name, host_name,
    count(*) AS event_count, min(start_time) AS first_seen, max(start_time) AS last_seen
FROM folded_events
WHERE login_name IN (
    SELECT principal_name FROM folded_principals
    WHERE principal_kind = 'db_login' AND NOT is_enabled
    EXCEPT
    SELECT principal_name FROM folded_principals
    WHERE principal_kind = 'db_login' AND is_enabled
)
GROUP BY ALL
