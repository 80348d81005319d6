-- The real use that the first cycle finds on the new server DB02.
SELECT date_hour, database_name, host_name, login_name, application_name, count(*) AS hits
FROM keyed_events
WHERE database_name NOT IN ('audit_store', 'admin_store')
    AND host_name <> 'db02'
    AND host_name NOT IN (SELECT value FROM folded_settings WHERE setting = 'monitoringserver')
    AND EXISTS (SELECT 1 FROM folded_settings WHERE setting = 'monitoringserver')
GROUP BY ALL
