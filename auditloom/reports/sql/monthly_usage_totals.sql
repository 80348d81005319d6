-- Real use by month, database and application, with subtotals and a grand total.
SELECT
    CASE grouping(month_start, database_name, application_name)
        WHEN 0 THEN 'application' WHEN 1 THEN 'database' WHEN 3 THEN 'month' ELSE 'all'
    END AS total_level,
    month_start,
    database_name,
    application_name,
    sum(hits)::BIGINT AS hits,
    count(DISTINCT login_name) AS logins
FROM (SELECT *, date_trunc('month', date_hour)::DATE AS month_start FROM legit_summary)
GROUP BY ROLLUP (month_start, database_name, application_name)
HAVING count(*) > 0
