-- The direct members of every group as domain or local accounts.
SELECT host_name, group_name, member_name, member_class FROM classified_members
