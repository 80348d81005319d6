-- The tables that each database's audited statements name.
SELECT
    database_name,
    object_name,
    count(*) AS event_count,
    count(DISTINCT login_name) AS logins,
    max(start_time) AS last_seen
FROM (
    SELECT
        *,
        unnest(list_distinct(regexp_extract_all(
            translate(lower(left(text_data, 1000)), '[]', ''),
            '(^|[^a-z0-9_.])(from|join|into|update|using)[ \t\r\n]+([a-z0-9_]*\.[a-z0-9_.]*)',
            3
        ))) AS object_name
    FROM folded_events
)
GROUP BY ALL
