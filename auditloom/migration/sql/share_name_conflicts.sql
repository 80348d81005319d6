-- The share names that several hosts would claim on one target.
SELECT
    coalesce(target_host, host_name) AS target_host,
    share_name,
    count(DISTINCT host_name) AS claims,
    bool_or(source_host IS NULL) AS is_on_target
FROM (
    SELECT lower(rtrim(host_name, ' ')) AS host_name, lower(rtrim(share_name, ' ')) AS share_name
    FROM file_shares
)
LEFT JOIN host_moves ON source_host = host_name
WHERE NOT ends_with(share_name, '$')
GROUP BY ALL
HAVING claims > 1
