-- uses: all_readings
SELECT server_id, sample_time, max(cpu_pct) AS cpu_pct, max(mem_pct) AS mem_pct,
       max(net_in) AS net_in, max(net_out) AS net_out, max(disk_io) AS disk_io,
       count(DISTINCT layout)::INTEGER AS sources
FROM all_readings
GROUP BY server_id, sample_time
