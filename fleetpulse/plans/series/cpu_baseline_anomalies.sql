-- uses: cpu_readings
SELECT server_id, sample_time, cpu_pct,
       count(*) OVER baseline AS baseline_readings,
       avg(cpu_pct::DOUBLE) OVER baseline AS baseline_mean,
       (cpu_pct::DOUBLE - baseline_mean) / greatest(stddev_samp(cpu_pct::DOUBLE) OVER baseline, 1) AS score
FROM cpu_readings
WHERE cpu_pct BETWEEN 0 AND 100
WINDOW baseline AS (PARTITION BY server_id ORDER BY epoch_us(sample_time)
                    RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_readings >= 10 AND abs(score) > 3
