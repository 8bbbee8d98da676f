-- uses: dated_messages
SELECT replace(topic, 'topic-', '') AS layout, server_id, event_time AS sample_time,
       TRY_CAST(cpu_pct AS FLOAT) AS cpu_pct, TRY_CAST(mem_pct AS FLOAT) AS mem_pct,
       net_in, net_out, disk_io
FROM dated_messages
