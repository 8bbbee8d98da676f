-- uses: metric_values, typed_records
WITH fresh AS (
    SELECT server_id, TRY_CAST(cpu_pct AS FLOAT)::DOUBLE AS cpu_pct, TRY_CAST(mem_pct AS FLOAT)::DOUBLE AS mem_pct,
           net_in, net_out, disk_io
    FROM typed_records
    WHERE sample_time IS NOT NULL AND server_id <> ''
), sides AS (
    SELECT unnest([server_id, '']) AS server_id, metric, value, true AS is_old FROM metric_values
    UNION ALL
    SELECT unnest([server_id, '']), metric, value, false
    FROM fresh UNPIVOT (value FOR metric IN (cpu_pct, mem_pct, net_in, net_out, disk_io))
), shares AS (
    SELECT *, count(*) FILTER (is_old) OVER so_far / nullif(count(*) FILTER (is_old) OVER whole, 0) AS old_share,
           count(*) FILTER (NOT is_old) OVER so_far / nullif(count(*) FILTER (NOT is_old) OVER whole, 0) AS new_share
    FROM sides
    WINDOW whole AS (PARTITION BY server_id, metric), so_far AS (PARTITION BY server_id, metric ORDER BY value)
)
SELECT server_id, metric, count(*) FILTER (is_old) AS old_readings, count(*) FILTER (NOT is_old) AS new_readings,
       min(value) FILTER (old_share >= 0.5) AS old_median, min(value) FILTER (new_share >= 0.5) AS new_median,
       max(abs(old_share - new_share)) AS distance
FROM shares
GROUP BY server_id, metric
