-- uses: cpu_mem_pairs
SELECT * FROM cpu_mem_pairs
