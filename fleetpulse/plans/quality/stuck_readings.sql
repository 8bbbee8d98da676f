-- uses: disk_readings
WITH moments AS (
    SELECT server_id, sample_time, max(disk_io) AS disk_io
    FROM disk_readings WHERE disk_io IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY sample_time)
              - row_number() OVER (PARTITION BY server_id, disk_io ORDER BY sample_time) AS run
    FROM moments
)
SELECT server_id, min(sample_time) AS run_start, max(sample_time) AS run_end, count(*) AS readings, disk_io
FROM numbered
GROUP BY server_id, disk_io, run
HAVING readings >= 3 AND run_end >= run_start + INTERVAL 30 SECONDS
