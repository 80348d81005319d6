-- The access paths in recent use that no ignore rule matches.
SELECT *
FROM (
    SELECT
        database_name, host_name, login_name, application_name,
        max(date_hour) AS last_access, max(hits) AS peak_hourly_hits
    FROM recent_use
    GROUP BY ALL
)
WHERE NOT EXISTS (
    SELECT 1
    FROM folded_settings
    WHERE CASE setting
        WHEN 'ignoredatabase' THEN value = database_name
        WHEN 'ignorehost' THEN value = host_name
        WHEN 'ignorelogin' THEN regexp_full_match(login_name, regex)
        WHEN 'ignoreapplication' THEN regexp_full_match(application_name, regex)
    END
)
