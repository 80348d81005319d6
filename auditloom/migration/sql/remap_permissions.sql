-- Every permission entry under the names in force after the moves.
SELECT
    ordinal,
    host_name AS source_host,
    coalesce(target_host, host_name) AS target_host,
    share_name,
    CASE WHEN is_renamed THEN target_host || substr(account_name, length(host_name) + 1)
        ELSE account_name
    END AS account_name,
    is_renamed AS account_changed
FROM (
    SELECT *, target_host IS NOT NULL AND starts_with(account_name, host_name || '\') AS is_renamed
    FROM folded_entries
    LEFT JOIN host_moves ON source_host = host_name
)
