-- The runs of hours without any summary row.
SELECT
    covered + INTERVAL 1 HOUR AS gap_start,
    lead(covered) OVER (ORDER BY covered) - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, gap_end) + 1 AS missing_hours
FROM (SELECT DISTINCT date_trunc('hour', date_hour) AS covered FROM stored_summary)
QUALIFY missing_hours > 0
