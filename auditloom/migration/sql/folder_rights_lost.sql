-- On moving hosts, the rights that only entries before an account's last one name.
SELECT
    host_name, share_name, account_name, access_type, target_host,
    string_agg(name, ', ' ORDER BY flag) AS lost_rights
FROM (
    SELECT host_name, share_name, account_name, access_type, flag
    FROM (
        SELECT
            * EXCLUDE (flag),
            unnest(if(is_unknown, [flag, 1 << 21], [flag])) AS flag,
            max(ordinal) OVER (PARTITION BY host_name, share_name, account_name, access_type) AS last
        FROM folder_rule_bits
    )
    GROUP BY host_name, share_name, account_name, access_type, flag, last
    HAVING if(flag = 1 << 21, min(ordinal), max(ordinal)) < last
)
JOIN (
    VALUES
        ('ReadData', 1), ('WriteData', 2), ('AppendData', 4), ('ReadExtendedAttributes', 8),
        ('WriteExtendedAttributes', 16), ('ExecuteFile', 32), ('DeleteSubdirectoriesAndFiles', 64),
        ('ReadAttributes', 128), ('WriteAttributes', 256), ('Delete', 65536),
        ('ReadPermissions', 131072), ('ChangePermissions', 262144), ('TakeOwnership', 524288),
        ('Synchronize', 1048576), ('Unknown', 1 << 21)
) AS basic_rights (name, flag) USING (flag)
JOIN host_moves ON source_host = host_name
GROUP BY ALL
