-- uses: net_disk_windows
SELECT server_id, strftime(window_start, '%H:%M:%S') AS window_start,
       strftime(window_end, '%H:%M:%S') AS window_end, max_net_in, max_disk_io, alert
FROM net_disk_windows
WHERE NOT is_leading
