-- The summary once every batch of the trace has been added to it.
SELECT date_hour, database_name, host_name, login_name, application_name, sum(hits)::BIGINT AS hits
FROM (SELECT * FROM folded_summary UNION ALL BY NAME SELECT *, 1 AS hits FROM keyed_events)
GROUP BY ALL
