-- Every user database graded by its use.
WITH
    listed AS (SELECT *, lower(rtrim(database_name, ' ')) AS name FROM db_catalog),
    ever AS (
        SELECT database_name AS name, max(date_hour) AS last_access FROM legit_summary GROUP BY ALL
    ),
    lately AS (
        SELECT database_name AS name, sum(hits) AS hits, count(DISTINCT login_name) AS logins
        FROM recent_use
        GROUP BY ALL
    )
SELECT
    database_name,
    db_state,
    CASE
        WHEN name NOT IN (SELECT database_name FROM folded_summary) THEN 'never_used'
        WHEN last_access IS NULL THEN 'infrastructure_only'
        WHEN logins IS NULL THEN 'stale'
        ELSE 'active'
    END AS usage_grade,
    last_access,
    coalesce(hits, 0)::BIGINT AS year_hits,
    coalesce(logins, 0) AS year_logins
FROM listed
LEFT JOIN ever USING (name)
LEFT JOIN lately USING (name)
WHERE name NOT IN ('master', 'model', 'msdb', 'tempdb', 'audit_store', 'admin_store')
