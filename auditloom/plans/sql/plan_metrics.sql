-- Total and per-execution figures of every cached statement.
SELECT
    '0x' || hex(plan_handle) AS plan_handle,
    '0x' || hex(query_hash) AS query_hash,
    execution_count,
    total_elapsed_time / 1e6 AS total_elapsed_sec,
    max_elapsed_time / 1e6 AS max_elapsed_sec,
    min_elapsed_time / 1e6 AS min_elapsed_sec,
    a::DOUBLE / 1e6 AS avg_elapsed_sec,
    total_worker_time / 1e6 AS total_cpu_sec,
    c::DOUBLE / 1e6 AS avg_cpu_sec,
    total_logical_reads // nullif(n, 0) AS avg_logical_reads
FROM classified_statements
