-- uses: all_readings
SELECT server_id, sample_time, metric, CAST(value AS DOUBLE) AS value
FROM all_readings UNPIVOT (value FOR metric IN (cpu_pct, mem_pct, net_in, net_out, disk_io))
