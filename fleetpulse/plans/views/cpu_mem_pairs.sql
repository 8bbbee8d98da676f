-- uses: all_readings
SELECT server_id, sample_time, cpu.cpu_pct, mem.mem_pct
FROM all_readings AS cpu JOIN all_readings AS mem USING (server_id, sample_time)
WHERE cpu.layout = 'cpu' AND mem.layout = 'mem'
