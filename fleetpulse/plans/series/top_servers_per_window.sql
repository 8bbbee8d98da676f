-- uses: net_readings
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, sample_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM net_readings WHERE net_in IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY max(net_in) DESC, server_id))::INTEGER AS place,
       server_id, max(net_in) AS max_net_in
FROM placed
GROUP BY window_start, server_id
QUALIFY place <= 5
