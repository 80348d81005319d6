-- The clients whose audited statements are those of toxic plans.
SELECT
    database_name, host_name, login_name, application_name,
    count(*) AS toxic_events,
    count(DISTINCT left(text_data, 1000)) AS statements,
    max(start_time) AS last_seen
FROM folded_events
WHERE left(text_data, 1000) IN (
    SELECT left(query_text, 1000)
    FROM classified_statements
    JOIN sql_text USING (sql_handle)
    WHERE concern <> ''
)
GROUP BY ALL
