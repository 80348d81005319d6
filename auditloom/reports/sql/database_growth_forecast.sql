-- A least-squares line through each database's 366 daily totals of 2024.
WITH
    active AS (
        SELECT database_name, dayofyear(date_hour) - 1 AS x, sum(hits) AS y
        FROM folded_summary
        WHERE year(date_hour) = 2024
        GROUP BY ALL
    ),
    calendar AS (
        SELECT database_name, unnest(range(366)) AS x
        FROM (SELECT DISTINCT database_name FROM active)
    )
SELECT
    database_name,
    count(y)::INT AS active_days,
    regr_slope(coalesce(y, 0), x) AS slope,
    regr_intercept(coalesce(y, 0), x) AS intercept,
    greatest(intercept + slope * 455, 0) AS forecast_hits
FROM calendar
LEFT JOIN active USING (database_name, x)
GROUP BY database_name
