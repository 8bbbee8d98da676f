-- uses: net_disk_windows
SELECT server_id, window_start, raw_net_in, raw_disk_io, alert AS alert_rounded,
       CASE WHEN raw_net_in > 4672.74 AND raw_disk_io > 4519.4 THEN 'Network flood + Disk thrash suspected'
            WHEN raw_net_in > 4672.74 THEN 'Possible DDoS'
            WHEN raw_disk_io > 4519.4 THEN 'Disk thrash suspected'
            ELSE '' END AS alert_raw
FROM net_disk_windows
WHERE max_net_in IS NOT NULL AND max_disk_io IS NOT NULL AND alert <> alert_raw
