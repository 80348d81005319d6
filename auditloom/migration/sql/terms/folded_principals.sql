-- The principals with their names folded.
SELECT * REPLACE (
    lower(rtrim(host_name, ' ')) AS host_name,
    lower(rtrim(principal_name, ' ')) AS principal_name
)
FROM host_principals
