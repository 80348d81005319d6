-- The quietest four hours of the week of each database.
WITH week AS (
    SELECT database_name, (isodow(date_hour) - 1) * 24 + hour(date_hour) AS slot, sum(hits) AS hits
    FROM recent_use
    GROUP BY ALL
)
SELECT
    database_name,
    start_slot::INT AS start_slot,
    coalesce(sum(hits) FILTER ((slot - start_slot + 168) % 168 < 4), 0)::BIGINT AS window_hits,
    sum(hits)::BIGINT AS total_hits
FROM (SELECT *, unnest(range(168)) AS start_slot FROM week)
GROUP BY database_name, start_slot
QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY window_hits, start_slot) = 1
