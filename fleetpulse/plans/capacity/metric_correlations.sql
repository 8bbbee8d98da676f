-- uses: complete_records
WITH metrics(place, metric) AS (
    VALUES (1, 'cpu_pct'), (2, 'mem_pct'), (3, 'net_in'), (4, 'net_out'), (5, 'disk_io')
), vectors AS (
    SELECT server_id, [cpu_pct, mem_pct, net_in, net_out, disk_io] AS vector FROM complete_records
)
SELECT server_id, a.metric AS metric_a, b.metric AS metric_b, count(*) AS samples,
       CASE WHEN count(DISTINCT vector[a.place]) > 1 AND count(DISTINCT vector[b.place]) > 1
            THEN corr(vector[a.place], vector[b.place]) END AS correlation
FROM vectors, metrics AS a JOIN metrics AS b ON a.place < b.place
GROUP BY server_id, a.metric, b.metric
HAVING samples >= 3
