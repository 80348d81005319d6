-- The last folder rule per share, account and access type.
SELECT host_name, share_name, account_name, access_type, ordinal, rights, inheritance, propagation
FROM folded_entries
WHERE acl_layer = 'file'
QUALIFY ordinal = max(ordinal) OVER (PARTITION BY host_name, share_name, account_name, access_type)
