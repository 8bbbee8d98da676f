-- uses: cpu_readings, mem_readings, net_readings, disk_readings, streamed_readings
-- The landed rows together with the messages, whose clock times fall on the same day.
SELECT * REPLACE (DATE '2025-03-14' + CAST(sample_time AS TIME) AS sample_time) FROM streamed_readings
UNION ALL BY NAME SELECT 'cpu' AS layout, * FROM cpu_readings
UNION ALL BY NAME SELECT 'mem' AS layout, * FROM mem_readings
UNION ALL BY NAME SELECT 'net' AS layout, * FROM net_readings
UNION ALL BY NAME SELECT 'disk' AS layout, * FROM disk_readings
