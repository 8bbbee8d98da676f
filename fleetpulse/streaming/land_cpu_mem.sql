-- uses: decoded_messages
SELECT replace(topic, 'topic-', '') AS layout, nullif(ts, '') AS ts, nullif(server_id, '') AS server_id,
       cpu_pct, mem_pct
FROM decoded_messages
WHERE reason IS NULL AND topic IN ('topic-cpu', 'topic-mem')
