-- uses: typed_records
WITH each_cell AS (
    SELECT coalesce(server_id, '') AS server_id,
           unnest(['cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io']) AS metric,
           unnest([cells.cpu_pct, cells.mem_pct, cells.net_in, cells.net_out, cells.disk_io]) AS cell,
           unnest([cpu_pct, mem_pct, net_in, net_out, disk_io]) AS value
    FROM typed_records
), judged AS (
    SELECT *, value >= 0 AND if(metric LIKE '%pct', value <= 100, value < 100000000) AS fits FROM each_cell
)
SELECT server_id, metric, count(*) AS cells,
       count(*) FILTER (coalesce(cell, '') = '') AS missing,
       count(*) FILTER (cell <> '' AND value IS NULL) AS unreadable,
       count(*) FILTER (fits) AS in_range, count(*) FILTER (NOT fits) AS out_of_range,
       min(value) AS min_value, max(value) AS max_value
FROM judged
GROUP BY server_id, metric
