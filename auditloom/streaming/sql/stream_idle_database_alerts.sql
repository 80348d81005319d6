-- The events in which a client touches a database that no client used in the past year.
SELECT *
FROM (
    SELECT
        source_seq,
        lower(rtrim(left(database_name, 50), ' ')) AS database_name,
        lower(rtrim(host_name, ' ')) AS host_name,
        lower(rtrim(login_name, ' ')) AS login_name,
        start_time
    FROM accepted_events
)
WHERE host_name NOT IN (SELECT value FROM infrastructure_hosts)
    AND database_name NOT IN ('audit_store', 'admin_store')
    AND database_name NOT IN (
        SELECT database_name
        FROM folded_summary
        WHERE date_hour > TIMESTAMP '2024-01-10'
            AND host_name NOT IN (SELECT value FROM infrastructure_hosts)
    )
