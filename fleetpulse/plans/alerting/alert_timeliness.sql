-- uses: dated_messages
-- Every pair is built. It counts from the arrival of its later half.
WITH pairs AS (
    SELECT 'cpu_mem' AS job, server_id, event_time, greatest(a.broker_ts, b.broker_ts) AS known_at,
           TRY_CAST(a.cpu_pct AS FLOAT)::DOUBLE AS one, TRY_CAST(b.mem_pct AS FLOAT)::DOUBLE AS other
    FROM dated_messages AS a JOIN dated_messages AS b USING (server_id, event_time)
    WHERE a.topic = 'topic-cpu' AND b.topic = 'topic-mem'
    UNION ALL
    SELECT 'net_disk', server_id, event_time, greatest(a.broker_ts, b.broker_ts), a.net_in, b.disk_io
    FROM dated_messages AS a JOIN dated_messages AS b USING (server_id, event_time)
    WHERE a.topic = 'topic-net' AND b.topic = 'topic-disk'
), placed AS (
    SELECT *, time_bucket(INTERVAL 10 SECONDS, event_time) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM pairs
), states AS (
    SELECT DISTINCT job, server_id, window_start, known_at,
           if(job = 'cpu_mem', TRY_CAST((avg(one) OVER so_far)::VARCHAR AS DECIMAL(38, 2)) > 90.73,
              TRY_CAST(TRY_CAST((max(one) OVER so_far)::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) > 4672.74)::INT
           + 2 * if(job = 'cpu_mem', TRY_CAST((avg(other) OVER so_far)::VARCHAR AS DECIMAL(38, 2)) > 77.73,
              TRY_CAST(TRY_CAST((max(other) OVER so_far)::VARCHAR AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) > 4519.4)::INT
           AS exceeded
    FROM placed
    WINDOW so_far AS (PARTITION BY job, server_id, window_start ORDER BY known_at)
), labelled AS (
    SELECT *, coalesce(if(job = 'cpu_mem',
               ['CPU spike suspected', 'Memory saturation suspected', 'High CPU + Memory stress'],
               ['Possible DDoS', 'Disk thrash suspected', 'Network flood + Disk thrash suspected']
           )[exceeded], '') AS alert
    FROM states
), compared AS (
    SELECT *, lag(alert, 1, '') OVER (PARTITION BY job, server_id, window_start ORDER BY known_at) AS previous
    FROM labelled
)
SELECT job, server_id, window_start, min(known_at) FILTER (alert <> '') AS raised_at,
       max(known_at) FILTER (alert <> previous) AS settled_at,
       arg_min(alert, known_at) FILTER (alert <> '') AS first_alert, arg_max(alert, known_at) AS final_alert,
       (epoch_us(raised_at) - epoch_us(window_start)) / 1e6 - 30 AS delay_seconds
FROM compared
GROUP BY job, server_id, window_start
HAVING raised_at IS NOT NULL
