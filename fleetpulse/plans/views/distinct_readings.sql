-- uses: cpu_readings, mem_readings
SELECT DISTINCT 'cpu' AS layout, * FROM cpu_readings
UNION ALL BY NAME SELECT DISTINCT 'mem' AS layout, * FROM mem_readings
