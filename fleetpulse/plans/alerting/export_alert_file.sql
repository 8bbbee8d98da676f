-- uses: cpu_mem_report
SELECT row_number() OVER (ORDER BY server_id, window_start) AS line_no,
       * REPLACE (printf('%.2f', avg_cpu) AS avg_cpu, printf('%.2f', avg_mem) AS avg_mem)
FROM cpu_mem_report
