-- Each moving host with its one target.
SELECT source_host, min(target_host) AS target_host
FROM planned_pairs
WHERE source_host <> '' AND target_host <> '' AND source_host <> target_host
GROUP BY ALL
