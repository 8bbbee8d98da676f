SELECT topic, date_trunc('minute', broker_ts) AS minute_start, count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM topic_messages
GROUP BY ALL
