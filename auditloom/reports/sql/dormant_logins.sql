-- The enabled database logins without an access in the past year.
SELECT logins.host_name, principal_name AS login_name, max(date_hour) AS last_access
FROM enabled_principals AS logins
LEFT JOIN (SELECT login_name, max(date_hour) AS date_hour FROM folded_summary GROUP BY ALL) AS used
    ON used.login_name = right(principal_name, 40)
WHERE principal_kind = 'db_login'
GROUP BY ALL
HAVING last_access IS NULL OR last_access <= TIMESTAMP '2024-01-10'
