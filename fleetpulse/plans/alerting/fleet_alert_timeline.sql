-- uses: net_disk_windows
SELECT window_start, count(*) AS servers,
       count(*) FILTER (alert = 'Network flood + Disk thrash suspected') AS both_servers,
       count(*) FILTER (alert = 'Possible DDoS') AS ddos_servers,
       count(*) FILTER (alert = 'Disk thrash suspected') AS thrash_servers,
       count(*) FILTER (alert <> '') / count(*) AS alert_share
FROM net_disk_windows
GROUP BY window_start
