-- uses: cpu_mem_report
SELECT (row_number() OVER (ORDER BY server_id, window_start))::INTEGER AS row_no, *,
       count(*) OVER () AS total_rows
FROM cpu_mem_report
QUALIFY row_no <= 50
