-- uses: dated_messages
SELECT server_id, count(*) AS messages, count(*) FILTER (event_time > broker_ts) AS early_messages,
       greatest(max(epoch_us(event_time) - epoch_us(broker_ts)), 0) / 1e6 AS seconds_ahead
FROM dated_messages
GROUP BY server_id
