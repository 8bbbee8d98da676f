-- uses: cpu_mem_windows, net_disk_windows
SELECT server_id, window_start, avg_cpu, avg_mem, cpu_mem_windows.alert AS cpu_mem_alert,
       max_net_in, max_disk_io, net_disk_windows.alert AS net_disk_alert
FROM cpu_mem_windows FULL JOIN net_disk_windows USING (server_id, window_start)
