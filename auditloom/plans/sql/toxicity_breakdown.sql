-- The plan cache by reason and concern.
SELECT
    toxicity_reason,
    concern,
    count(*) AS statements,
    count(DISTINCT plan_handle) AS plans,
    sum(execution_count)::BIGINT AS executions,
    sum(total_elapsed_time)::BIGINT AS elapsed_us,
    sum(total_worker_time)::BIGINT AS cpu_us
FROM classified_statements
GROUP BY ALL
