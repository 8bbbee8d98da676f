-- uses: mem_readings
WITH moments AS (
    SELECT server_id, epoch_us(sample_time) AS micros, avg(mem_pct::DOUBLE) AS value
    FROM mem_readings WHERE mem_pct BETWEEN 0 AND 100 GROUP BY ALL
), spans AS (
    SELECT *, lead(micros) OVER server AS next_micros, lead(value) OVER server AS next_value
    FROM moments
    WINDOW server AS (PARTITION BY server_id ORDER BY micros)
), bridged AS (
    SELECT *, unnest(range((micros // 10000000 + 1) * 10000000, next_micros, 10000000)) AS grid
    FROM spans WHERE next_micros - micros <= 60000000
)
SELECT server_id, make_timestamp(micros) AS grid_time, value AS mem_pct, true AS measured
FROM moments WHERE micros % 10000000 = 0
UNION ALL
SELECT server_id, make_timestamp(grid),
       value + (next_value - value) * (grid - micros) / (next_micros - micros), false
FROM bridged
