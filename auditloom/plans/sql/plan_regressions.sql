-- The plans at least five times slower than the best plan of their query.
SELECT
    *,
    first(plan_handle) OVER best_first AS best_plan_handle,
    first(avg_elapsed_us) OVER best_first AS best_avg_elapsed_us,
    avg_elapsed_us / best_avg_elapsed_us AS slowdown
FROM (
    SELECT
        '0x' || hex(query_hash) AS query_hash,
        '0x' || hex(plan_handle) AS plan_handle,
        sum(execution_count)::BIGINT AS executions,
        (sum(total_elapsed_time) // nullif(sum(execution_count), 0))::BIGINT AS avg_elapsed_us
    FROM query_stats
    WHERE query_hash IS NOT NULL
    GROUP BY ALL
)
WHERE executions > 0 AND avg_elapsed_us > 0
WINDOW best_first AS (PARTITION BY query_hash ORDER BY avg_elapsed_us, plan_handle)
QUALIFY avg_elapsed_us >= 5 * best_avg_elapsed_us::HUGEINT
