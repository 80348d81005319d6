-- One numbered line per toxic plan, worst first.
SELECT
    plan_handle,
    row_number() OVER (ORDER BY max(toxicity_score) DESC NULLS LAST, plan_handle) AS line_no,
    count(*) AS toxic_rows,
    max(toxicity_score) AS worst_score,
    eviction_statement
FROM triaged_statements
WHERE concern <> '' AND query_text NOT ILIKE '%dm_exec_query_stats%'
GROUP BY plan_handle, eviction_statement
