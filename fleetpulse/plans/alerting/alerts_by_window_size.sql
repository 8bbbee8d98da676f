-- uses: other_window_settings as window_settings, cpu_mem_windows
SELECT size_seconds, server_id, window_start, avg_cpu, avg_mem, alert
FROM cpu_mem_windows
WHERE NOT is_leading AND alert <> ''
