-- uses: all_readings
WITH sisters(layout, sister) AS (VALUES ('cpu', 'mem'), ('mem', 'cpu'), ('net', 'disk'), ('disk', 'net')),
marked AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM all_readings AS other
        WHERE other.layout = sister AND other.server_id = own.server_id
          AND other.sample_time = own.sample_time) AS alone
    FROM all_readings AS own JOIN sisters USING (layout)
)
SELECT layout, server_id, count(*) AS total_rows, count(*) FILTER (alone) AS unmatched_rows,
       min(sample_time) FILTER (alone) AS first_unmatched, max(sample_time) FILTER (alone) AS last_unmatched
FROM marked
GROUP BY layout, server_id
HAVING bool_or(alone)
