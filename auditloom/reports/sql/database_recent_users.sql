-- The hosts and logins that used orders_live in the past year.
SELECT '#PastYear' AS result_set, host_name, login_name, max(date_hour) AS last_access
FROM legit_summary
WHERE database_name = 'orders_live' AND date_hour >= TIMESTAMP '2024-01-10'
GROUP BY ALL
ORDER BY last_access DESC
