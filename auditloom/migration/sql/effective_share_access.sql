-- Each account's access to each visible share, through nested groups.
SELECT
    host_name,
    share_name,
    coalesce(member_name, entries.account_name) AS account_name,
    CASE
        WHEN bool_or(access_type = 'Deny') THEN 'None'
        WHEN bool_or(rights = 'Full') THEN 'Full'
        WHEN bool_or(rights = 'Change') THEN 'Change'
        ELSE 'Read'
    END AS access_level,
    count(DISTINCT ordinal) AS entry_count
FROM folded_entries AS entries
SEMI JOIN shown_shares USING (host_name, share_name)
LEFT JOIN reachable_members ON group_name = entries.account_name
WHERE acl_layer = 'share'
    AND rights IN ('Read', 'Change', 'Full')
    AND coalesce(member_name, entries.account_name) NOT IN (SELECT name FROM qualified_groups)
GROUP BY ALL
