-- The entries for local accounts that are missing or disabled.
SELECT
    ordinal, entries.host_name, share_name, acl_layer, account_name,
    CASE
        WHEN count(principal_name) = 0 THEN 'missing'
        WHEN count(*) FILTER (principal_kind = 'group' OR is_enabled) = 0 THEN 'disabled'
    END AS problem
FROM folded_entries AS entries
LEFT JOIN folded_principals AS principals
    ON principals.host_name = entries.host_name
    AND principal_name = substr(account_name, length(entries.host_name) + 2)
    AND principal_kind IN ('local_user', 'group')
WHERE starts_with(account_name, entries.host_name || '\')
GROUP BY ALL
HAVING problem IS NOT NULL
