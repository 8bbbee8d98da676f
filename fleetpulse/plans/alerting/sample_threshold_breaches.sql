-- uses: net_disk_pairs
SELECT *, CASE WHEN disk_io <= 4519.4 THEN 'Possible DDoS'
               WHEN net_in <= 4672.74 THEN 'Disk thrash suspected'
               ELSE 'Network flood + Disk thrash suspected' END AS alert
FROM net_disk_pairs
WHERE net_in IS NOT NULL AND disk_io IS NOT NULL AND (net_in > 4672.74 OR disk_io > 4519.4)
