-- uses: typed_records
SELECT unnest(cells),
       concat_ws(',',
           if(sample_time IS NULL, 'ts', NULL), if(server_id <> '', NULL, 'server_id'),
           if(cpu_pct IS NULL, 'cpu_pct', NULL), if(mem_pct IS NULL, 'mem_pct', NULL),
           if(net_in IS NULL, 'net_in', NULL), if(net_out IS NULL, 'net_out', NULL),
           if(disk_io IS NULL, 'disk_io', NULL)) AS faults
FROM typed_records
WHERE sample_time IS NULL OR coalesce(server_id, '') = '' OR NOT has_all_numbers
