-- uses: all_readings, streamed_readings
WITH sent AS (SELECT layout, server_id, sample_time, count(*) AS m FROM streamed_readings GROUP BY ALL),
landed AS (SELECT layout, server_id, sample_time, count(*) AS r FROM all_readings GROUP BY ALL),
compared AS (
    SELECT layout, server_id, sample_time, coalesce(m, 0) AS m, coalesce(r, 0) AS r
    FROM sent FULL JOIN landed USING (layout, server_id, sample_time)
)
SELECT layout, server_id, sum(least(m, r))::BIGINT AS "matched",
       sum(greatest(m - r, 0))::BIGINT AS lost, sum(greatest(r - m, 0))::BIGINT AS surplus
FROM compared
WHERE sample_time >= (SELECT min(sample_time) FROM sent WHERE layout = compared.layout)
  AND sample_time <= (SELECT max(sample_time) FROM landed WHERE layout = compared.layout)
GROUP BY layout, server_id
