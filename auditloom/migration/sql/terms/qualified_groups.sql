-- The names under which groups appear as members and in permission entries.
SELECT DISTINCT host_name || '\' || principal_name AS name
FROM folded_principals
WHERE principal_kind = 'group'
