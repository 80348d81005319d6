-- The triage report before any search, without the plans that session 51 is running.
SELECT
    '0x' || hex(plan_handle) AS plan_handle,
    '0x' || hex(query_hash) AS query_hash,
    execution_count,
    m::DOUBLE / 1e6 AS max_elapsed_sec,
    a::DOUBLE / 1e6 AS avg_elapsed_sec,
    c::DOUBLE / 1e6 AS avg_cpu_sec,
    total_logical_reads // nullif(n, 0) AS avg_logical_reads,
    last_execution_time,
    toxicity_reason,
    concern,
    toxicity_score,
    'DBCC FREEPROCCACHE (0x' || hex(plan_handle) || ');' AS eviction_statement,
    query_text
FROM classified_statements
JOIN sql_text USING (sql_handle)
ANTI JOIN (SELECT plan_handle FROM exec_requests WHERE session_id = 51) USING (plan_handle)
