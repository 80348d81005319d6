-- A verdict on each distinct planned move.
SELECT
    source_host,
    target_host,
    map_rows,
    CASE
        WHEN source_host = '' THEN 'missing_source'
        WHEN target_host = '' THEN 'missing_target'
        WHEN source_host = target_host THEN 'same_host'
        WHEN count(*) FILTER (is_usable) OVER (PARTITION BY source_host) > 1 THEN 'several_targets'
        WHEN count(*) FILTER (is_usable) OVER (PARTITION BY target_host) > 1 THEN 'shared_target'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT
        *,
        source_host <> '' AND target_host <> '' AND source_host <> target_host AS is_usable,
        count(*) AS map_rows
    FROM planned_pairs
    GROUP BY ALL
)
