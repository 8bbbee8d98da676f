-- uses: data_lines
WITH bound AS (
    SELECT file_path, line_no, texts,
           texts[list_position(names, 'ts')] AS ts,
           texts[list_position(names, 'server_id')] AS server_id,
           numbers[list_position(names, 'cpu_pct')] AS cpu_pct,
           numbers[list_position(names, 'mem_pct')] AS mem_pct,
           numbers[list_position(names, 'net_in')] AS net_in,
           numbers[list_position(names, 'net_out')] AS net_out,
           numbers[list_position(names, 'disk_io')] AS disk_io
    FROM data_lines
    WHERE file_name = 'dataset.csv'
      AND list_sort(list_filter(names, lambda name:
              name IN ('ts', 'server_id', 'cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io')))
          = list_sort(['ts', 'server_id', 'cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io'])
)
SELECT * EXCLUDE (texts),
       CASE WHEN texts IS NULL THEN 'malformed'
            WHEN list_count([cpu_pct, mem_pct, net_in, net_out, disk_io]) < 5 THEN 'bad_number'
            ELSE 'ok' END AS status
FROM bound
