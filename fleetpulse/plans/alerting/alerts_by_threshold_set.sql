-- uses: cpu_mem_windows, net_disk_windows
WITH limits AS (
    SELECT set_id, 'cpu_mem' AS job, cpu_threshold AS first_limit, mem_threshold AS second_limit
    FROM threshold_sets
    UNION ALL SELECT set_id, 'net_disk', net_threshold, disk_threshold FROM threshold_sets
), statistics AS (
    SELECT 'cpu_mem' AS job, server_id, avg_cpu AS one, avg_mem AS other FROM cpu_mem_windows
    UNION ALL SELECT 'net_disk', server_id, max_net_in::DOUBLE, max_disk_io::DOUBLE FROM net_disk_windows
), counted AS (
    SELECT set_id, job, count(server_id) AS windows,
           count(*) FILTER (usable AND one > first_limit AND other > second_limit) AS both_over,
           count(*) FILTER (usable AND one > first_limit AND other <= second_limit) AS first_only,
           count(*) FILTER (usable AND one <= first_limit AND other > second_limit) AS second_only
    FROM (SELECT *, isfinite(first_limit) AND isfinite(second_limit) AS usable FROM limits)
    LEFT JOIN statistics USING (job)
    GROUP BY set_id, job
)
SELECT * EXCLUDE (windows), windows - both_over - first_only - second_only AS no_alert FROM counted
