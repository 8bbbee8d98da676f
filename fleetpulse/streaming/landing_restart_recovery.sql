-- uses: decoded_messages
SELECT topic, partition_id, count(*) FILTER (reason IS NULL) AS landed, count(reason) AS rejected,
       min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
FROM decoded_messages
WHERE reason IS DISTINCT FROM 'unknown_topic'
GROUP BY topic, partition_id
