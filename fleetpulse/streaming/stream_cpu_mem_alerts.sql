-- uses: streamed_readings as all_readings, cpu_mem_windows
SELECT server_id, window_start, window_end, avg_cpu, avg_mem, alert FROM cpu_mem_windows
