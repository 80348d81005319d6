-- The triage of the statements that contain "select".
SELECT *
FROM triaged_statements
WHERE query_text ILIKE '%select%' AND query_text NOT ILIKE '%dm_exec_query_stats%'
ORDER BY toxicity_score DESC NULLS LAST
