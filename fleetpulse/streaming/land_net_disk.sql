-- uses: decoded_messages
SELECT replace(topic, 'topic-', '') AS layout, nullif(ts, '') AS ts, nullif(server_id, '') AS server_id,
       net_in, net_out, disk_io
FROM decoded_messages
WHERE reason IS NULL AND topic IN ('topic-net', 'topic-disk')
