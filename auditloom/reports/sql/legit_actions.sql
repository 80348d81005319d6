-- The summary rows that show real use, as stored.
SELECT *
FROM stored_summary
WHERE lower(rtrim(database_name, ' ')) NOT IN ('audit_store', 'admin_store')
    AND lower(rtrim(host_name, ' ')) IN (SELECT host_name FROM legit_summary)
