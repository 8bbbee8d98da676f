-- uses: decoded_messages
SELECT topic, partition_id, msg_offset, payload, reason FROM decoded_messages WHERE reason IS NOT NULL
