-- uses: data_lines
WITH layouts(layout, file_name, header) AS (
    VALUES ('cpu', 'cpu_data.csv', 'ts,server_id,cpu_pct'),
           ('mem', 'mem_data.csv', 'ts,server_id,mem_pct'),
           ('net', 'net_data.csv', 'ts,server_id,net_in,net_out'),
           ('disk', 'disk_data.csv', 'ts,server_id,disk_io')
), bound AS (
    SELECT file_path, line_no, layout, texts, texts[1] AS ts, texts[2] AS server_id,
           TRY_CAST(if(layout = 'cpu', numbers[3], NULL) AS FLOAT) AS cpu_pct,
           TRY_CAST(if(layout = 'mem', numbers[3], NULL) AS FLOAT) AS mem_pct,
           if(layout = 'net', numbers[3], NULL) AS net_in,
           if(layout = 'net', numbers[4], NULL) AS net_out,
           if(layout = 'disk', numbers[3], NULL) AS disk_io
    FROM data_lines JOIN layouts USING (file_name, header)
)
SELECT * EXCLUDE (texts),
       CASE WHEN texts IS NULL THEN 'malformed'
            WHEN list_count([cpu_pct, mem_pct, net_in, net_out, disk_io]) < list_count(texts[3:])
            THEN 'bad_number'
            ELSE 'ok' END AS status
FROM bound
