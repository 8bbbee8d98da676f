-- uses: cpu_mem_windows
WITH marked AS (
    SELECT *, (lag(alert) OVER server = alert
               AND lag(window_start) OVER server = window_start - INTERVAL 10 SECONDS) IS NOT TRUE AS begins
    FROM cpu_mem_windows
    WHERE NOT is_leading
    WINDOW server AS (PARTITION BY server_id ORDER BY window_start)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY server_id ORDER BY window_start) AS episode
    FROM marked
)
SELECT server_id, min(window_start) AS episode_start, max(window_end) AS episode_end, alert,
       count(*) AS windows, max(avg_cpu) AS peak_cpu, max(avg_mem) AS peak_mem
FROM numbered
WHERE alert <> ''
GROUP BY server_id, episode, alert
