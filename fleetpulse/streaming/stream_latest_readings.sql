-- uses: dated_messages
SELECT server_id, metric, event_time, reading
FROM dated_messages UNPIVOT (reading FOR metric IN (cpu_pct, mem_pct, net_in, net_out, disk_io))
QUALIFY row_number() OVER (
    PARTITION BY server_id, metric
    ORDER BY event_time DESC, broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
