-- uses: cpu_readings
WITH RECURSIVE moments AS MATERIALIZED (
    SELECT server_id, sample_time, avg(cpu_pct::DOUBLE) AS cpu_value,
           row_number() OVER server AS place,
           pow(0.5, (epoch_us(sample_time) - epoch_us(lag(sample_time) OVER server)) / 30e6) AS weight
    FROM cpu_readings
    WHERE cpu_pct BETWEEN 0 AND 100
    GROUP BY server_id, sample_time
    WINDOW server AS (PARTITION BY server_id ORDER BY sample_time)
), walk AS (
    SELECT server_id, sample_time, cpu_value, cpu_value AS smoothed, place FROM moments WHERE place = 1
    UNION ALL
    SELECT moments.server_id, moments.sample_time, moments.cpu_value,
           weight * walk.smoothed + (1 - weight) * moments.cpu_value, moments.place
    FROM walk JOIN moments ON moments.server_id = walk.server_id AND moments.place = walk.place + 1
)
SELECT * EXCLUDE (place) FROM walk
