-- uses: cpu_readings, mem_readings
WITH mem AS (
    SELECT server_id, sample_time AS mem_time, max(mem_pct) AS mem_pct
    FROM mem_readings WHERE mem_pct IS NOT NULL GROUP BY ALL
)
SELECT cpu.server_id, sample_time, cpu_pct,
       if(mem.mem_time >= sample_time - INTERVAL 30 SECONDS, mem.mem_time, NULL) AS mem_time,
       if(mem.mem_time >= sample_time - INTERVAL 30 SECONDS, mem.mem_pct, NULL) AS mem_pct
FROM cpu_readings AS cpu
ASOF LEFT JOIN mem ON cpu.server_id = mem.server_id AND sample_time >= mem.mem_time
WHERE cpu_pct IS NOT NULL
