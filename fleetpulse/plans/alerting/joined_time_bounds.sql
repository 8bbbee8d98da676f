-- uses: cpu_mem_windows, net_disk_windows
SELECT 'cpu_mem' AS job, count(*) AS pairs, count(DISTINCT server_id) AS servers,
       min(sample_time) AS first_ts, max(sample_time) AS last_ts,
       (SELECT count(*) FROM cpu_mem_windows) AS server_windows
FROM cpu_mem_pairs
UNION ALL
SELECT 'net_disk', count(*), count(DISTINCT server_id), min(sample_time), max(sample_time),
       (SELECT count(*) FROM net_disk_windows)
FROM net_disk_pairs
