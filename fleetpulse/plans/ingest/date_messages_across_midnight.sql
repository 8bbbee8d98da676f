-- uses: dated_messages
SELECT topic, partition_id, msg_offset, server_id, event_time, event_time::DATE AS event_date
FROM dated_messages
