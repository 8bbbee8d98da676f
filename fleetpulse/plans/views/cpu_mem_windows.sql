-- uses: cpu_mem_pairs, window_settings
-- Means are rounded by way of their shortest decimal text.
WITH placed AS (
    SELECT *, time_bucket(to_seconds(slide_seconds), sample_time)
              - to_seconds(unnest(range(0, size_seconds, slide_seconds))) AS window_start
    FROM cpu_mem_pairs, window_settings
), means AS (
    SELECT size_seconds, server_id, window_start, window_start + to_seconds(size_seconds) AS window_end,
           avg(cpu_pct::DOUBLE)::VARCHAR::DECIMAL(38, 2)::VARCHAR::DOUBLE AS avg_cpu,
           avg(mem_pct::DOUBLE)::VARCHAR::DECIMAL(38, 2)::VARCHAR::DOUBLE AS avg_mem
    FROM placed
    WHERE sample_time < window_start + to_seconds(size_seconds)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN avg_cpu IS NULL OR avg_mem IS NULL THEN ''
            WHEN avg_cpu > 90.73 AND avg_mem > 77.73 THEN 'High CPU + Memory stress'
            WHEN avg_cpu > 90.73 THEN 'CPU spike suspected'
            WHEN avg_mem > 77.73 THEN 'Memory saturation suspected'
            ELSE '' END AS alert,
       window_start < (SELECT min(sample_time) FROM cpu_mem_pairs) AS is_leading
FROM means
