-- Every group's members at any depth, found breadth first.
WITH RECURSIVE
    steps AS (
        SELECT host_name || '\' || group_name AS parent, member_name AS child FROM listed_members
    ),
    found (group_name, member_name, depth) USING KEY (group_name, member_name) AS (
        SELECT DISTINCT parent, child, 1 FROM steps
        UNION ALL
        SELECT DISTINCT found.group_name, child, found.depth + 1
        FROM found
        JOIN steps ON parent = found.member_name
        ANTI JOIN recurring.found AS known
            ON known.group_name = found.group_name AND known.member_name = child
    )
SELECT *, member_name IN (SELECT name FROM qualified_groups) AS is_group
FROM found
WHERE group_name <> member_name
