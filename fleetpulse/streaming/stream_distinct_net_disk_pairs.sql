-- uses: dated_messages
SELECT DISTINCT server_id, event_time, net.net_in, net.net_out, disk.disk_io
FROM dated_messages AS net JOIN dated_messages AS disk USING (server_id, event_time)
WHERE net.topic = 'topic-net' AND disk.topic = 'topic-disk'
