-- The shares of the moving hosts with their new paths and the entries to apply.
SELECT
    host_name,
    share_name,
    target_host,
    regexp_replace(share_path, '^[Ee]:', 'F:') AS target_path,
    share_description,
    ordinal, acl_layer, account_name, rights, access_type, inheritance, propagation
FROM share_entries
JOIN host_moves ON source_host = lower(rtrim(host_name, ' '))
QUALIFY acl_layer IS DISTINCT FROM 'file' OR ordinal = max(ordinal) OVER (
    PARTITION BY host_name, share_name, acl_layer, lower(rtrim(account_name, ' ')), access_type
)
