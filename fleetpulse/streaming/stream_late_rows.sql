-- uses: dated_messages
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM dated_messages
    WHERE topic = 'topic-cpu' AND broker_ts <= event_time + INTERVAL 30 SECONDS
)
SELECT server_id, window_start, count(*) AS messages, avg(cpu_pct) AS avg_cpu FROM placed GROUP BY ALL
