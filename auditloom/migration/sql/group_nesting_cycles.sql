-- The groups that contain one another, or themselves.
SELECT
    group_name,
    least(group_name, min(member_name)) AS cycle_name,
    count(*) FILTER (member_name <> group_name) + 1 AS cycle_groups
FROM (
    SELECT down.group_name, down.member_name
    FROM reachable_members AS down
    JOIN reachable_members AS up
        ON up.group_name = down.member_name AND up.member_name = down.group_name
    UNION
    SELECT member_name, member_name
    FROM listed_members
    WHERE member_name = host_name || '\' || group_name
)
GROUP BY group_name
