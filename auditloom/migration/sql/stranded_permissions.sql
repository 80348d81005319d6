-- The entries on other hosts that name the accounts of a moving host.
SELECT
    ordinal, host_name, share_name, acl_layer, account_name,
    target_host || substr(account_name, length(source_host) + 1) AS new_account_name
FROM folded_entries
JOIN host_moves ON source_host = regexp_extract(account_name, '^([^\\]*)\\', 1)
WHERE source_host <> host_name
