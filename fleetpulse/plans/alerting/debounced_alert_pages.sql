-- uses: cpu_mem_windows
WITH alerting AS (
    SELECT * FROM cpu_mem_windows WHERE alert <> '' AND NOT is_leading
), beginnings AS (
    SELECT server_id, window_start AS trouble_start
    FROM alerting AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM alerting AS earlier
        WHERE earlier.server_id = own.server_id AND earlier.window_start < own.window_start
          AND earlier.window_end + INTERVAL 120 SECONDS > own.window_start)
)
SELECT alerting.server_id, trouble_start, list(window_end ORDER BY window_end)[6] AS paged_at,
       max(window_end) + INTERVAL 120 SECONDS AS resolved_at, count(*) AS windows
FROM alerting
ASOF JOIN beginnings ON alerting.server_id = beginnings.server_id AND window_start >= trouble_start
GROUP BY alerting.server_id, trouble_start
HAVING windows >= 6
