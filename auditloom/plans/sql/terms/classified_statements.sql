-- Every cached statement with its averages, reason, concern and score.
SELECT
    *,
    execution_count AS n,
    max_elapsed_time::HUGEINT AS m,
    (total_elapsed_time // nullif(n, 0))::HUGEINT AS a,
    (total_worker_time // nullif(n, 0))::HUGEINT AS c,
    CASE
        WHEN m >= 10 * a THEN 'outlier'
        WHEN m >= 30000000 THEN 'very_slow'
        WHEN n <= 3 AND a >= 5000000 THEN 'rare_expensive'
        WHEN a >= 5 * c THEN 'waiting'
        ELSE 'ok'
    END AS toxicity_reason,
    CASE
        WHEN m >= 5 * a THEN 'max_5x_avg'
        WHEN m >= 10000000 THEN 'max_10s'
        WHEN n <= 3 AND a >= 3000000 THEN 'rare_3s'
        ELSE ''
    END AS concern,
    (200 * (m * c + a * a) + a * c) // nullif(2 * a * c, 0) AS hundredths,
    (try_cast(hundredths AS DECIMAL(10, 0)) * 0.01)::DECIMAL(10, 2) AS toxicity_score
FROM query_stats
