-- uses: all_readings
SELECT if(layout IN ('cpu', 'mem'), 'cpu_mem', 'net_disk') AS job, server_id, sample_time,
       count(*) FILTER (layout IN ('cpu', 'net')) AS left_rows,
       count(*) FILTER (layout IN ('mem', 'disk')) AS right_rows,
       left_rows * right_rows AS pairs,
       count(DISTINCT (layout, cpu_pct, mem_pct, net_in, net_out, disk_io)) > count(DISTINCT layout)
           AS conflicting
FROM all_readings
GROUP BY job, server_id, sample_time
HAVING left_rows > 1 OR right_rows > 1
