-- The user databases that the summary has never seen.
SELECT
    database_name || CASE WHEN db_state = 6 THEN ' (offline)' ELSE '' END AS database_name, db_state
FROM db_catalog
WHERE lower(rtrim(database_name, ' ')) NOT IN ('master', 'model', 'msdb', 'tempdb')
    AND lower(rtrim(database_name, ' ')) NOT IN (SELECT database_name FROM folded_summary)
