-- The toxic statements that match "from%where" and that no monitoring program is running.
SELECT *
FROM triaged_statements
ANTI JOIN (
    SELECT '0x' || hex(plan_handle) AS plan_handle
    FROM exec_requests
    JOIN exec_sessions USING (session_id)
    JOIN folded_settings ON setting = 'ignoreprogram' AND value = lower(rtrim(program_name, ' '))
) USING (plan_handle)
WHERE concern <> ''
    AND query_text ILIKE '%from%where%' AND query_text NOT ILIKE '%dm_exec_query_stats%'
ORDER BY toxicity_score DESC NULLS LAST
