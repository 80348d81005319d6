-- The users, logins and memberships to create on each target host.
SELECT DISTINCT
    source_host,
    target_host,
    item_kind,
    group_name,
    CASE
        WHEN starts_with(name, source_host || '\')
        THEN target_host || substr(name, length(source_host) + 1)
        ELSE name
    END AS account_name
FROM (
    SELECT host_name, principal_kind, NULL, principal_name FROM enabled_principals
    UNION ALL
    SELECT host_name, member_class || '_member', group_name, member_name FROM classified_members
) AS items (source_host, item_kind, group_name, name)
JOIN host_moves USING (source_host)
