-- uses: metric_values
WITH periods AS (
    SELECT *, 'minute' AS grain, date_trunc('minute', sample_time) AS period_start FROM metric_values
    UNION ALL SELECT *, 'hour', date_trunc('hour', sample_time) FROM metric_values
)
SELECT grain, period_start, coalesce(periods.server_id, '') AS server_id, metric, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM periods
GROUP BY grain, period_start, metric, ROLLUP (periods.server_id)
