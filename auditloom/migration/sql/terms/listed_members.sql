-- The direct members of each group.
SELECT DISTINCT host_name, principal_name AS group_name, lower(rtrim(member, ' ')) AS member_name
FROM (SELECT *, unnest(member_names) AS member FROM folded_principals)
WHERE principal_kind = 'group' AND member IS NOT NULL
