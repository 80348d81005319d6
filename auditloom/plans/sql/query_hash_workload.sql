-- The queries ranked by CPU, with the share of CPU down to each rank.
SELECT
    *,
    row_number() OVER ranking AS cpu_rank,
    sum(cpu_us) OVER ranking / nullif(sum(cpu_us) OVER (), 0) AS cumulative_cpu_share
FROM (
    SELECT
        '0x' || hex(query_hash) AS query_hash,
        count(DISTINCT plan_handle) AS plans,
        sum(execution_count)::BIGINT AS executions,
        sum(total_worker_time)::BIGINT AS cpu_us,
        sum(total_elapsed_time)::BIGINT AS elapsed_us,
        max(max_elapsed_time) AS max_elapsed_us
    FROM query_stats
    WHERE query_hash IS NOT NULL
    GROUP BY ALL
)
WINDOW ranking AS (ORDER BY cpu_us DESC, query_hash)
