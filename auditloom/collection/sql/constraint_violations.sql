-- How many rows break each rule.
UNPIVOT (
    SELECT
        count(*) - count(host_name) AS "not_null:host_name",
        count(*) - count(login_name) AS "not_null:login_name",
        count(*) - count(database_name) AS "not_null:database_name",
        count(*) - count(database_id) AS "not_null:database_id",
        count(*) - count(start_time) AS "not_null:start_time",
        count(*) FILTER (length(host_name) > 30) AS "width:host_name:30",
        count(*) FILTER (length(login_name) > 40) AS "width:login_name:40",
        count(*) FILTER (length(login_name) > 255) AS "width:login_name:255",
        count(*) FILTER (length(database_name) > 50) AS "width:database_name:50",
        count(*) FILTER (length(application_name) > 100) AS "width:application_name:100",
        count(*) FILTER (length(text_data) > 1000) AS "width:text_data:1000",
        count(*) - count(DISTINCT source_seq) AS "key:trace_events",
        (
            SELECT count(*) - count(
                DISTINCT (date_hour, database_name, host_name, login_name, application_name)
            )
            FROM folded_summary
        ) AS "key:stored_summary"
    FROM trace_events
)
ON COLUMNS(*) INTO NAME rule_name VALUE violations
