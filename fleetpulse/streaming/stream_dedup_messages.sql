-- uses: dated_messages
SELECT DISTINCT topic, server_id, event_time, cpu_pct, mem_pct, net_in, net_out, disk_io FROM dated_messages
