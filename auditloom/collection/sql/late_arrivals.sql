-- Per batch, the events of hours before the newest hour of the earlier batches.
WITH reached AS (
    SELECT
        batch_id,
        max(max(date_hour)) OVER (
            ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_earlier_hour
    FROM keyed_events
    GROUP BY batch_id
)
SELECT
    batch_id,
    count(*) AS event_count,
    newest_earlier_hour,
    count(*) FILTER (date_hour < newest_earlier_hour) AS late_events,
    count(DISTINCT date_hour) FILTER (date_hour < newest_earlier_hour) AS reopened_hours,
    greatest(max(date_diff('hour', date_hour, newest_earlier_hour)), 0) AS max_hours_late
FROM keyed_events
JOIN reached USING (batch_id)
GROUP BY ALL
