-- The summary rows and hits that each ignore rule matches.
WITH
    rules AS (
        SELECT *
        FROM folded_settings
        WHERE setting IN ('ignoredatabase', 'ignorehost', 'ignorelogin', 'ignoreapplication')
    ),
    paths AS (
        SELECT * EXCLUDE (date_hour, hits), count(*) AS row_count, sum(hits) AS hits
        FROM folded_summary
        GROUP BY ALL
    ),
    matches AS (
        SELECT
            param_name, param_value, row_count, hits,
            count(*) OVER (PARTITION BY database_name, host_name, login_name, application_name)
                AS matching_rules
        FROM paths
        JOIN rules ON CASE setting
            WHEN 'ignoredatabase' THEN value = database_name
            WHEN 'ignorehost' THEN value = host_name
            WHEN 'ignorelogin' THEN regexp_full_match(login_name, regex)
            ELSE regexp_full_match(application_name, regex)
        END
    )
SELECT
    param_name,
    param_value,
    coalesce(sum(row_count), 0)::BIGINT AS matched_rows,
    coalesce(sum(hits), 0)::BIGINT AS matched_hits,
    coalesce(sum(row_count) FILTER (matching_rules = 1), 0)::BIGINT AS sole_rows
FROM rules
LEFT JOIN matches USING (param_name, param_value)
GROUP BY ALL
