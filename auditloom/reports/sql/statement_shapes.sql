-- Each database's audited statements, grouped by their text without literals.
SELECT database_name, shape, count(*) AS event_count, count(DISTINCT statement) AS variants
FROM (
    SELECT
        database_name,
        left(text_data, 1000) AS statement,
        regexp_replace(lower(statement), '(''[^'']*'')+', '?', 'g') AS without_strings,
        regexp_replace(without_strings, '\b[0-9]+\b', '?', 'g') AS without_numbers,
        trim(regexp_replace(without_numbers, '[ \t\r\n]+', ' ', 'g'), ' ') AS one_line,
        regexp_replace(one_line, '\?(, \?)+', '?', 'g') AS shape
    FROM folded_events
    WHERE text_data IS NOT NULL
)
GROUP BY ALL
