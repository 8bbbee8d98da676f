-- uses: all_readings
SELECT server_id,
       first_value(server_id) OVER (
           PARTITION BY lower(trim(server_id, ' ')) ORDER BY count(*) DESC, server_id) AS usual_id,
       count(*) AS alias_rows, min(sample_time) AS first_seen, max(sample_time) AS last_seen
FROM all_readings
GROUP BY server_id
QUALIFY server_id <> usual_id
