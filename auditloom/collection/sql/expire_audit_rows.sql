-- Per day, the accepted events that expire and those that stay, and all hits.
SELECT
    event_date,
    count(*) FILTER (expires) AS expired_rows,
    count(*) FILTER (NOT expires) AS kept_rows,
    sum(hits)::BIGINT AS summary_hits
FROM (
    SELECT
        start_time::DATE AS event_date,
        start_time < '2025-01-07' AND batch_id < (SELECT max(batch_id) FROM trace_events) AS expires,
        1 AS hits
    FROM accepted_events
    UNION ALL
    SELECT date_hour::DATE, NULL, hits FROM stored_summary
)
GROUP BY ALL
