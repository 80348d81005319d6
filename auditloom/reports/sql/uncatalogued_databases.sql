-- The databases with recorded use that the catalog lacks.
SELECT
    database_name,
    min(date_hour) AS first_access,
    max(date_hour) AS last_access,
    sum(hits)::BIGINT AS hits,
    count(DISTINCT login_name) AS logins
FROM folded_summary
WHERE database_name NOT IN (SELECT lower(rtrim(database_name, ' ')) FROM db_catalog)
    AND database_name NOT IN (SELECT lower(rtrim(left(database_name, 50), ' ')) FROM db_catalog)
GROUP BY ALL
