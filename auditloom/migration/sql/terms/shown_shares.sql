-- The folded names of the shares that are not hidden.
SELECT lower(rtrim(host_name, ' ')) AS host_name, lower(rtrim(share_name, ' ')) AS share_name
FROM file_shares
WHERE NOT ends_with(rtrim(share_name, ' '), '$')
