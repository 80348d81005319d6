-- The trace events that the audit accepts, as written.
SELECT *
FROM trace_events
WHERE database_id >= 5
    AND host_name IS NOT NULL AND database_name IS NOT NULL AND start_time IS NOT NULL
    AND lower(rtrim(application_name, ' ')) IS DISTINCT FROM 'tracer'
