-- uses: streamed_readings as all_readings, net_disk_windows
SELECT server_id, window_start, window_end, max_net_in, max_disk_io, alert FROM net_disk_windows
