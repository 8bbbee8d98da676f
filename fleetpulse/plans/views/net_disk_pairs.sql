-- uses: all_readings
SELECT server_id, sample_time, net.net_in, disk.disk_io
FROM all_readings AS net JOIN all_readings AS disk USING (server_id, sample_time)
WHERE net.layout = 'net' AND disk.layout = 'disk'
