-- The summary names that stand for several different names.
SELECT
    column_name,
    coalesce(stored, '') AS stored_name,
    count(DISTINCT [lower(rtrim(name, ' '))]) AS full_names,
    count(*) AS event_count
FROM (
    SELECT 'database_name', database_name, lower(rtrim(left(database_name, 50), ' '))
    FROM accepted_events
    UNION ALL
    SELECT 'host_name', host_name, lower(rtrim(left(host_name, 30), ' '))
    FROM accepted_events
    UNION ALL
    SELECT 'login_name', login_name, right(lower(rtrim(left(login_name, 255), ' ')), 40)
    FROM accepted_events
    UNION ALL
    SELECT 'application_name', application_name, lower(rtrim(left(application_name, 100), ' '))
    FROM accepted_events
) AS names (column_name, name, stored)
GROUP BY ALL
HAVING full_names > 1
