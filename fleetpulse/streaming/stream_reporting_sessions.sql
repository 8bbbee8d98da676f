-- uses: dated_messages
WITH marked AS (
    SELECT server_id, event_time, count(*) AS messages,
           lag(event_time) OVER (PARTITION BY server_id ORDER BY event_time)
               <= event_time - INTERVAL 30 SECONDS AS begins
    FROM dated_messages
    GROUP BY server_id, event_time
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY server_id ORDER BY event_time) AS number
    FROM marked
)
SELECT server_id, min(event_time) AS session_start, max(event_time) AS last_seen,
       sum(messages)::BIGINT AS messages,
       max(event_time) + INTERVAL 30 SECONDS <= (SELECT max(event_time) FROM dated_messages) AS ended
FROM numbered
GROUP BY server_id, number
