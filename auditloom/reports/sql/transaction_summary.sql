-- Calls per hour and client, without the monitor and the server itself.
SELECT date_hour, database_name, host_name, login_name, application_name, count(*) AS calls
FROM audited_events
WHERE host_name NOT IN (SELECT value FROM infrastructure_hosts)
    AND (SELECT count(DISTINCT setting) FROM infrastructure_hosts) = 2
GROUP BY ALL
