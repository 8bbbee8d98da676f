-- uses: all_readings
WITH steps AS (
    SELECT server_id, lag(sample_time) OVER (PARTITION BY server_id ORDER BY sample_time) AS gap_start,
           sample_time AS gap_end
    FROM all_readings
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM steps WHERE gap_seconds > 30
