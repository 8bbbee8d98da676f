-- uses: dated_messages
SELECT server_id, event_time, cpu.cpu_pct, mem.mem_pct
FROM dated_messages AS cpu JOIN dated_messages AS mem USING (server_id, event_time)
WHERE cpu.topic = 'topic-cpu' AND mem.topic = 'topic-mem'
