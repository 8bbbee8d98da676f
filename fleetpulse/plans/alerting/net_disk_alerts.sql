-- uses: net_disk_report
SELECT * FROM net_disk_report
