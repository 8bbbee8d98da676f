-- uses: streamed_readings as all_readings, net_disk_windows
WITH steps AS (
    SELECT server_id, window_start,
           lag(alert, 1, '') OVER (PARTITION BY server_id ORDER BY window_start) AS previous_alert, alert
    FROM net_disk_windows
)
SELECT *, CASE WHEN previous_alert = '' THEN 'raised' WHEN alert = '' THEN 'cleared'
               ELSE 'changed' END AS change_kind
FROM steps
WHERE alert <> previous_alert
