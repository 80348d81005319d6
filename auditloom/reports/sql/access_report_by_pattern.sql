-- The access report for the databases that match [B-L]%_Core.
SELECT *
FROM reported_paths
WHERE regexp_full_match(database_name, '(?s)[b-l].*.core')
ORDER BY database_name, host_name, login_name, application_name
