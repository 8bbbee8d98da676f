-- uses: distinct_readings as all_readings, cpu_mem_windows
SELECT server_id, window_start, avg_cpu, avg_mem, alert FROM cpu_mem_windows WHERE NOT is_leading
