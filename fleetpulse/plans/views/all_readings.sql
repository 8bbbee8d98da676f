-- uses: cpu_readings, mem_readings, net_readings, disk_readings
SELECT 'cpu' AS layout, * FROM cpu_readings
UNION ALL BY NAME SELECT 'mem' AS layout, * FROM mem_readings
UNION ALL BY NAME SELECT 'net' AS layout, * FROM net_readings
UNION ALL BY NAME SELECT 'disk' AS layout, * FROM disk_readings
