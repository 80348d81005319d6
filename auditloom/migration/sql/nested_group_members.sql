-- Every group's direct and indirect members.
SELECT group_name, member_name, depth, is_group FROM reachable_members
