-- uses: mem_readings
WITH timed AS (
    SELECT server_id, mem_pct::DOUBLE AS value,
           (epoch_us(sample_time) - max(epoch_us(sample_time)) OVER (PARTITION BY server_id)) / 3.6e9 AS age
    FROM mem_readings WHERE mem_pct BETWEEN 0 AND 100
), lines AS (
    SELECT server_id, count(*) AS readings,
           if(min(value) = max(value), 0, regr_slope(value, age)) AS slope_per_hour,
           regr_intercept(value, age) AS fitted_last
    FROM timed
    GROUP BY server_id
    HAVING count(DISTINCT age) >= 3
)
SELECT *, CASE WHEN fitted_last > 77.73 THEN 0
               WHEN slope_per_hour > 0.01 THEN (77.73 - fitted_last) / slope_per_hour END AS hours_to_limit
FROM lines
