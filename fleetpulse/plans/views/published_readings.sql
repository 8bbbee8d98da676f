-- uses: typed_records
SELECT unnest(['cpu', 'mem', 'net', 'disk']) AS layout, server_id, sample_time,
       TRY_CAST(cpu_pct AS FLOAT) AS cpu_pct, TRY_CAST(mem_pct AS FLOAT) AS mem_pct,
       net_in, net_out, disk_io
FROM typed_records
WHERE has_all_numbers AND server_id <> '' AND sample_time IS NOT NULL
