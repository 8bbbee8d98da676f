-- uses: net_disk_pairs
-- Maxima are rounded by way of their shortest decimal text.
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, sample_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM net_disk_pairs
), maxima AS (
    SELECT server_id, window_start, window_start + INTERVAL 30 SECONDS AS window_end,
           max(net_in) AS raw_net_in, max(disk_io) AS raw_disk_io,
           TRY_CAST(TRY_CAST(max(net_in)::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS max_net_in,
           TRY_CAST(TRY_CAST(max(disk_io)::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) AS max_disk_io
    FROM placed
    GROUP BY ALL
)
SELECT *,
       CASE WHEN max_net_in IS NULL OR max_disk_io IS NULL THEN ''
            WHEN max_net_in > 4672.74 AND max_disk_io > 4519.4 THEN 'Network flood + Disk thrash suspected'
            WHEN max_net_in > 4672.74 THEN 'Possible DDoS'
            WHEN max_disk_io > 4519.4 THEN 'Disk thrash suspected'
            ELSE '' END AS alert,
       CAST(window_start AS TIME) < TIME '20:54:00' AS is_leading
FROM maxima
