-- The pairs of databases with client hosts in common.
WITH clients AS (
    SELECT *, count(*) OVER (PARTITION BY database_name) AS hosts
    FROM (SELECT DISTINCT database_name, host_name FROM client_use)
)
SELECT
    a.database_name AS database_a,
    b.database_name AS database_b,
    count(*) AS shared_hosts,
    count(*) / (a.hosts + b.hosts - count(*)) AS similarity
FROM clients AS a
JOIN clients AS b ON a.host_name = b.host_name AND a.database_name < b.database_name
GROUP BY a.database_name, b.database_name, a.hosts, b.hosts
