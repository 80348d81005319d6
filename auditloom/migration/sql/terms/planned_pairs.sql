-- The host map with each name cut at its first dot and folded.
SELECT
    coalesce(lower(rtrim(split_part(source_fqdn, '.', 1), ' ')), '') AS source_host,
    coalesce(lower(rtrim(split_part(target_fqdn, '.', 1), ' ')), '') AS target_host
FROM host_map
