-- uses: typed_records
SELECT server_id, sample_time, cpu_pct, mem_pct, net_in, net_out, disk_io
FROM typed_records
WHERE server_id <> '' AND sample_time IS NOT NULL AND has_all_numbers
  AND least(cpu_pct, mem_pct, net_in, net_out, disk_io) >= 0
  AND greatest(cpu_pct, mem_pct) <= 100 AND greatest(net_in, net_out, disk_io) < 100000000
