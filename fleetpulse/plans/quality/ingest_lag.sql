-- uses: dated_messages
WITH arrivals AS (
    SELECT topic, date_trunc('minute', broker_ts) AS minute_start,
           (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 AS delay,
           event_time < max(event_time) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
               AS overtaken
    FROM dated_messages
)
SELECT topic, minute_start, count(*) AS messages, avg(delay) AS mean_lag,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(delay) AS max_lag, count(*) FILTER (overtaken) AS out_of_order
FROM arrivals
GROUP BY topic, minute_start
