-- The days with at least five times the average load of the four weeks before.
SELECT
    database_name,
    event_date,
    hits,
    sum(hits) OVER (
        PARTITION BY database_name
        ORDER BY event_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )::BIGINT AS prior_hits,
    28 * hits / nullif(prior_hits, 0) AS spike_ratio
FROM (
    SELECT database_name, date_hour::DATE AS event_date, sum(hits)::BIGINT AS hits
    FROM folded_summary
    GROUP BY ALL
)
QUALIFY event_date - min(event_date) OVER (PARTITION BY database_name) >= 28
    AND prior_hits > 0 AND 28 * hits >= 5 * prior_hits
