-- uses: landed_messages as all_readings, cpu_mem_report, net_disk_report
WITH supplied AS (SELECT * FROM threshold_sets ORDER BY set_id LIMIT 1)
SELECT job, server_id, window_start, window_end, avg_cpu, avg_mem, max_net_in, max_disk_io,
       CASE WHEN isfinite(avg_cpu + avg_mem + cpu_threshold + mem_threshold) THEN
                CASE WHEN avg_cpu > cpu_threshold AND avg_mem > mem_threshold THEN 'High CPU + Memory stress'
                     WHEN avg_cpu > cpu_threshold THEN 'CPU spike suspected'
                     WHEN avg_mem > mem_threshold THEN 'Memory saturation suspected'
                     ELSE '' END
            WHEN isfinite(net_threshold + disk_threshold + max_net_in + max_disk_io) THEN
                CASE WHEN max_net_in > net_threshold AND max_disk_io > disk_threshold
                     THEN 'Network flood + Disk thrash suspected'
                     WHEN max_net_in > net_threshold THEN 'Possible DDoS'
                     WHEN max_disk_io > disk_threshold THEN 'Disk thrash suspected'
                     ELSE '' END
            ELSE '' END AS alert
FROM (
    SELECT 'cpu_mem' AS job, * FROM cpu_mem_report
    UNION ALL BY NAME SELECT 'net_disk' AS job, * FROM net_disk_report
) LEFT JOIN supplied ON true
