-- uses: streamed_readings as all_readings, cpu_mem_windows
-- This holds for a log that fits into one batch, so that no message comes after its window.
SELECT server_id, window_start, window_end, avg_cpu, avg_mem, alert,
       window_end + INTERVAL 2 MINUTES <= max(window_start) OVER () AS is_final
FROM cpu_mem_windows
