-- The distinct permission entries with their names folded.
SELECT DISTINCT * REPLACE (
    lower(rtrim(host_name, ' ')) AS host_name,
    lower(rtrim(share_name, ' ')) AS share_name,
    lower(rtrim(account_name, ' ')) AS account_name
)
FROM acl_entries
