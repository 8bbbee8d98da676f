-- uses: net_readings
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, sample_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM net_readings WHERE net_in >= 0 AND net_out >= 0
)
SELECT server_id, window_start, count(*) AS readings, sum(net_in) AS total_in, sum(net_out) AS total_out,
       sum(net_in) / nullif(sum(net_out), 0) AS in_out_ratio
FROM placed
GROUP BY server_id, window_start
