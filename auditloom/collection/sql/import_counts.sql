-- What becomes of the raw rows of each batch.
SELECT
    batch_id,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'system') AS system_rows,
    count(*) FILTER (fate = 'tracer') AS tracer_rows,
    count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
    count(*) FILTER (fate = 'imported') AS imported_rows,
    count(*) - count(DISTINCT source_seq) AS repeated_rows
FROM (
    SELECT
        *,
        CASE
            WHEN database_id IS NULL OR database_id < 5 THEN 'system'
            WHEN lower(rtrim(application_name, ' ')) = 'tracer' THEN 'tracer'
            WHEN host_name IS NULL OR database_name IS NULL OR start_time IS NULL THEN 'incomplete'
            ELSE 'imported'
        END AS fate
    FROM trace_events
)
GROUP BY ALL
