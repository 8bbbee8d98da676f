-- uses: refreshed_readings as all_readings, net_disk_windows
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, sample_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM net_readings JOIN disk_readings USING (server_id, sample_time)
), earlier AS (
    SELECT server_id, window_start,
           TRY_CAST(TRY_CAST(max(net_in)::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS old_net_in,
           TRY_CAST(TRY_CAST(max(disk_io)::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS old_disk_io
    FROM placed GROUP BY ALL
)
SELECT server_id, window_start, window_end, max_net_in, max_disk_io, alert,
       CASE WHEN earlier.server_id IS NULL THEN 'inserted'
            WHEN max_net_in IS DISTINCT FROM old_net_in OR max_disk_io IS DISTINCT FROM old_disk_io
            THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM net_disk_windows LEFT JOIN earlier USING (server_id, window_start)
WHERE NOT is_leading
