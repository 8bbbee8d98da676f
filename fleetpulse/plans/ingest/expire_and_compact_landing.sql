SELECT layout, ts, nullif(server_id, '') AS server_id, cpu_pct, mem_pct, net_in, net_out, disk_io
FROM (
    SELECT 'cpu' AS layout, * FROM cpu_data
    UNION ALL BY NAME SELECT 'mem' AS layout, * FROM mem_data
    UNION ALL BY NAME SELECT 'net' AS layout, * FROM net_data
    UNION ALL BY NAME SELECT 'disk' AS layout, * FROM disk_data
)
WHERE regexp_full_match(ts, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') AND ts >= '21:30:00'
