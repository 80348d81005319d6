-- Each key that each batch inserts or updates, with its hits before and after.
WITH
    added AS (
        SELECT
            batch_id, date_hour, database_name, host_name, login_name, application_name,
            count(*) AS added_hits
        FROM keyed_events
        GROUP BY ALL
    ),
    opening AS (
        SELECT * EXCLUDE (hits), sum(hits) AS opening_hits FROM folded_summary GROUP BY ALL
    ),
    steps AS (
        SELECT
            *,
            opening_hits IS NULL AND row_number() OVER history = 1 AS is_new,
            (coalesce(opening_hits, 0) + sum(added_hits) OVER history)::BIGINT AS new_hits
        FROM added
        LEFT JOIN opening USING (date_hour, database_name, host_name, login_name, application_name)
        WINDOW history AS (
            PARTITION BY date_hour, database_name, host_name, login_name, application_name
            ORDER BY batch_id
        )
    )
SELECT
    batch_id, date_hour, database_name, host_name, login_name, application_name,
    CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change_kind,
    CASE WHEN NOT is_new THEN new_hits - added_hits END AS old_hits,
    added_hits,
    new_hits
FROM steps
