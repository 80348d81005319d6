-- The direct members with each class that applies to them.
SELECT *, 'domain' AS member_class
FROM listed_members
WHERE contains(member_name, '\') AND NOT starts_with(member_name, 'nt')
UNION ALL
SELECT *, 'local' FROM listed_members WHERE NOT starts_with(member_name, 'corp')
