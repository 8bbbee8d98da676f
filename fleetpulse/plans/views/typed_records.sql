-- Every wide record with its time and its numbers, each null where the cell is faulty.
SELECT cells, cells.ts, cells.server_id,
       CASE WHEN regexp_full_match(cells.ts, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN TRY_CAST('2025-03-14 ' || cells.ts AS TIMESTAMP) END AS sample_time,
       numbers[1] AS cpu_pct, numbers[2] AS mem_pct,
       numbers[3] AS net_in, numbers[4] AS net_out, numbers[5] AS disk_io,
       list_count(numbers) = 5 AS has_all_numbers
FROM (
    SELECT cells, list_transform([cpu_pct, mem_pct, net_in, net_out, disk_io], lambda cell:
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END) AS numbers
    FROM server_metrics AS cells
)
