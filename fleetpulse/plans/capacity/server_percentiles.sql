-- uses: metric_values
SELECT server_id, metric, readings, sorted[(50 * readings + 99) // 100] AS p50,
       sorted[(95 * readings + 99) // 100] AS p95, sorted[(99 * readings + 99) // 100] AS p99
FROM (
    SELECT server_id, metric, count(*) AS readings, list(value ORDER BY value) AS sorted
    FROM metric_values GROUP BY ALL
)
