-- uses: cpu_mem_windows
WITH newest AS (SELECT * FROM threshold_sets ORDER BY set_id DESC LIMIT 1)
SELECT server_id, window_start, avg_cpu, avg_mem,
       CASE WHEN date_trunc('hour', window_start) <> TIMESTAMP '2025-03-14 21:00:00' THEN alert
            WHEN isfinite(avg_cpu + avg_mem + cpu_threshold + mem_threshold) IS NOT TRUE THEN ''
            WHEN avg_cpu > cpu_threshold AND avg_mem > mem_threshold THEN 'High CPU + Memory stress'
            WHEN avg_cpu > cpu_threshold THEN 'CPU spike suspected'
            WHEN avg_mem > mem_threshold THEN 'Memory saturation suspected'
            ELSE '' END AS alert
FROM cpu_mem_windows LEFT JOIN newest ON true
WHERE NOT is_leading
