-- uses: published_readings as all_readings, cpu_mem_report, net_disk_report
SELECT job, server_id, window_start, window_end, avg_cpu, avg_mem, max_net_in, max_disk_io, alert
FROM (
    SELECT 'cpu_mem' AS job, * FROM cpu_mem_report
    UNION ALL BY NAME SELECT 'net_disk' AS job, * FROM net_disk_report
)
