-- Per day, the accepted events, the hits the summary started with, and their sum.
SELECT
    event_date,
    sum(events)::BIGINT AS audit_rows,
    sum(hits)::BIGINT AS earlier_hits,
    sum(events + hits)::BIGINT AS summary_hits
FROM (
    SELECT start_time::DATE AS event_date, 1 AS events, 0 AS hits FROM accepted_events
    UNION ALL
    SELECT date_hour::DATE, 0, hits FROM stored_summary
)
GROUP BY ALL
