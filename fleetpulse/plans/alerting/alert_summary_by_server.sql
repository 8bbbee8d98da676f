-- uses: cpu_mem_windows
SELECT server_id, count(*) AS windows,
       count(*) FILTER (alert = 'High CPU + Memory stress') AS stress_windows,
       count(*) FILTER (alert = 'CPU spike suspected') AS cpu_windows,
       count(*) FILTER (alert = 'Memory saturation suspected') AS mem_windows,
       count(*) FILTER (alert <> '') / count(*) AS alert_share,
       min(window_start) FILTER (alert <> '') AS first_alert,
       rank() OVER (ORDER BY count(*) FILTER (alert <> '') DESC) AS alert_rank
FROM cpu_mem_windows
WHERE NOT is_leading
GROUP BY server_id
