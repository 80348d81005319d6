-- The five logins with the most hits in each database in the past year.
SELECT
    database_name,
    login_name,
    row_number() OVER (PARTITION BY database_name ORDER BY hits DESC, login_name)::INT AS user_rank,
    hits,
    hits / nullif(sum(hits) OVER (PARTITION BY database_name), 0) AS hit_share,
    last_access
FROM (
    SELECT database_name, login_name, sum(hits)::BIGINT AS hits, max(date_hour) AS last_access
    FROM recent_use
    GROUP BY ALL
)
QUALIFY user_rank <= 5
