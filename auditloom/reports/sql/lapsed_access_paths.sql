-- The paths used on at least five days and then silent for over twice their longest pause.
WITH
    days AS (
        SELECT DISTINCT
            database_name, host_name, login_name, application_name, date_hour::DATE AS day
        FROM (FROM folded_summary UNION ALL BY NAME FROM keyed_events)
        WHERE database_name NOT IN ('audit_store', 'admin_store')
            AND host_name NOT IN (SELECT value FROM infrastructure_hosts)
            AND (SELECT count(DISTINCT setting) FROM infrastructure_hosts) = 2
    ),
    histories AS (SELECT * EXCLUDE (day), list(day ORDER BY day) AS used FROM days GROUP BY ALL)
SELECT
    * EXCLUDE (used),
    len(used) AS active_days,
    used[-1] AS last_day,
    list_max([used[n + 1] - used[n] FOR n IN range(1, len(used))])::INT AS longest_pause_days,
    (DATE '2025-01-10' - last_day)::INT AS silent_days
FROM histories
WHERE active_days >= 5 AND silent_days > 2 * longest_pause_days
