-- uses: flood_onsets, cpu_readings
SELECT onset.server_id, onset_time,
       count(*) FILTER (sample_time < onset_time) AS readings_before,
       avg(cpu_pct::DOUBLE) FILTER (sample_time < onset_time) AS cpu_before,
       count(*) FILTER (sample_time >= onset_time) AS readings_after,
       avg(cpu_pct::DOUBLE) FILTER (sample_time >= onset_time) AS cpu_after
FROM flood_onsets AS onset
LEFT JOIN (SELECT * FROM cpu_readings WHERE cpu_pct BETWEEN 0 AND 100) AS cpu
  ON cpu.server_id = onset.server_id
 AND sample_time >= onset_time - INTERVAL 60 SECONDS AND sample_time < onset_time + INTERVAL 60 SECONDS
GROUP BY onset.server_id, onset_time
