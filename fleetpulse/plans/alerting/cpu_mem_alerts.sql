-- uses: cpu_mem_report
SELECT * FROM cpu_mem_report
