-- uses: cpu_mem_windows, net_disk_windows
WITH statistics AS (
    SELECT 'avg_cpu' AS statistic, avg_cpu AS value FROM cpu_mem_windows
    UNION ALL SELECT 'avg_mem', avg_mem FROM cpu_mem_windows
    UNION ALL SELECT 'max_net_in', max_net_in::DOUBLE FROM net_disk_windows
    UNION ALL SELECT 'max_disk_io', max_disk_io::DOUBLE FROM net_disk_windows
), ordered AS (
    SELECT statistic, unnest([90, 95, 99]) AS percent_level, count(*) AS windows,
           list(value ORDER BY value) AS sorted
    FROM statistics
    WHERE value IS NOT NULL
    GROUP BY statistic
), chosen AS (
    SELECT *, sorted[(percent_level * windows + 99) // 100] AS threshold FROM ordered
)
SELECT * EXCLUDE (sorted), len(list_filter(sorted, lambda value: value > threshold)) AS windows_over
FROM chosen
