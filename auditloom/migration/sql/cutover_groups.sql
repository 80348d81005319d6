-- The groups of hosts that shared logins tie together: the smallest name spreads until none falls.
WITH RECURSIVE
    uses AS (SELECT DISTINCT host_name, login_name FROM client_use WHERE login_name <> ''),
    labels (host_name, group_host) USING KEY (host_name) AS (
        SELECT DISTINCT host_name, host_name FROM uses
        UNION ALL
        SELECT uses.host_name, min(offered)
        FROM (
            SELECT login_name, min(group_host) AS offered
            FROM labels
            JOIN uses USING (host_name)
            GROUP BY login_name
        )
        JOIN uses USING (login_name)
        JOIN recurring.labels AS held ON held.host_name = uses.host_name
        WHERE offered < held.group_host
        GROUP BY uses.host_name
    )
SELECT *
FROM labels
JOIN (
    SELECT
        group_host,
        count(DISTINCT host_name) AS group_hosts,
        count(DISTINCT login_name) AS group_logins
    FROM labels
    JOIN uses USING (host_name)
    GROUP BY ALL
) USING (group_host)
