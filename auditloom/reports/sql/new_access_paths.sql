-- The access paths of the trace that the summary has never seen.
SELECT *, login_name IN (SELECT login_name FROM folded_summary) AS known_login
FROM (
    SELECT
        database_name, host_name, login_name, application_name,
        min(start_time) AS first_seen, count(*) AS event_count
    FROM keyed_events
    ANTI JOIN folded_summary USING (database_name, host_name, login_name, application_name)
    GROUP BY ALL
)
