-- The reported clients that reach at least five databases.
SELECT
    login_name,
    application_name,
    count(*) AS databases,
    count(*) FILTER (clients = 1) AS sole_databases,
    max(last_access) AS last_access
FROM (
    SELECT
        login_name,
        application_name,
        max(last_access) AS last_access,
        count(*) OVER (PARTITION BY database_name) AS clients
    FROM reported_paths
    GROUP BY database_name, login_name, application_name
)
GROUP BY login_name, application_name
HAVING count(*) >= 5
