-- Each visible share with its two permission lists.
SELECT
    host_name, share_name, share_path, share_description,
    coalesce(
        list(struct_pack(ordinal, account_name, rights, access_type) ORDER BY ordinal)
            FILTER (acl_layer = 'share'),
        []
    ) AS share_permissions,
    coalesce(
        list(
            struct_pack(ordinal, account_name, rights, access_type, inheritance, propagation)
            ORDER BY ordinal
        ) FILTER (acl_layer = 'file'),
        []
    ) AS file_permissions
FROM share_entries
GROUP BY ALL
