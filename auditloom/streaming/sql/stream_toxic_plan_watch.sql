-- The queries with toxic statements, each with its slowest plan.
SELECT
    '0x' || hex(query_hash) AS query_hash,
    count(*) AS toxic_rows,
    max(max_elapsed_time) AS worst_elapsed_us,
    '0x' || hex(first(plan_handle ORDER BY max_elapsed_time DESC, plan_handle))
        AS worst_plan_handle,
    max(last_execution_time) AS last_execution_time
FROM classified_statements
JOIN sql_text USING (sql_handle)
WHERE concern <> '' AND query_hash IS NOT NULL AND query_text NOT ILIKE '%dm_exec_query_stats%'
GROUP BY ALL
