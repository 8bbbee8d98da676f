-- uses: typed_records
SELECT sample_time, hour(sample_time)::INTEGER AS sample_hour, server_id,
       cpu_pct, mem_pct, net_in, net_out, disk_io
FROM typed_records
WHERE sample_time IS NOT NULL AND server_id <> ''
