-- The folded summary rows that show real use.
SELECT *
FROM folded_summary
WHERE database_name NOT IN ('audit_store', 'admin_store')
    AND host_name NOT IN (SELECT value FROM infrastructure_hosts)
    AND (SELECT count(DISTINCT setting) FROM infrastructure_hosts) = 2
