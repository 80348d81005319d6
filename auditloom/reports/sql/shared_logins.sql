-- The logins used from several hosts within one hour.
SELECT
    login_name,
    count(*) AS shared_hours,
    max(hosts) AS peak_hosts,
    first(date_hour ORDER BY hosts DESC, date_hour) AS peak_hour,
    max(date_hour) AS last_shared
FROM (
    SELECT login_name, date_hour, count(DISTINCT host_name) AS hosts
    FROM legit_summary
    WHERE login_name <> '' AND host_name <> ''
    GROUP BY ALL
)
WHERE hosts >= 2
GROUP BY ALL
