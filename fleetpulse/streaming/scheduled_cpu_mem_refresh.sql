-- uses: refreshed_readings as all_readings, cpu_mem_report
SELECT * FROM cpu_mem_report
