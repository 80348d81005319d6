-- The rows and hits of each standing report.
SELECT
    *,
    (SELECT min(param_value) FROM folded_settings WHERE setting = 'sqlinstancename')
        AS instance_name
FROM (
    SELECT 'legit_actions', count(*), sum(hits)::BIGINT FROM legit_summary
    UNION ALL
    SELECT
        'transaction_summary',
        count(DISTINCT (date_hour, database_name, host_name, login_name, application_name)),
        nullif(count(*), 0)
    FROM audited_events
    WHERE host_name NOT IN (SELECT value FROM infrastructure_hosts)
        AND (SELECT count(DISTINCT setting) FROM infrastructure_hosts) = 2
    UNION ALL
    SELECT 'unused_databases', count(*), NULL
    FROM (SELECT lower(rtrim(database_name, ' ')) AS database_name FROM db_catalog)
    ANTI JOIN folded_summary USING (database_name)
    WHERE database_name NOT IN ('master', 'model', 'msdb', 'tempdb')
    UNION ALL
    SELECT
        'database_trends',
        count(DISTINCT (listed.database_name, date_hour::DATE)),
        sum(hits)::BIGINT
    FROM db_catalog AS listed
    LEFT JOIN folded_summary AS used ON used.database_name = lower(rtrim(listed.database_name, ' '))
    WHERE lower(rtrim(listed.database_name, ' ')) = 'orders_live'
        AND (date_hour IS NULL OR date_hour BETWEEN '2024-01-05' AND '2024-04-20')
) AS reports (report_name, row_count, total_hits)
