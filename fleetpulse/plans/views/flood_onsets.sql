-- uses: net_readings
SELECT server_id, sample_time AS onset_time
FROM (SELECT DISTINCT server_id, sample_time FROM net_readings WHERE net_in > 4672.74)
QUALIFY coalesce(
    lag(sample_time) OVER (PARTITION BY server_id ORDER BY sample_time) < sample_time - INTERVAL 30 SECONDS,
    true)
