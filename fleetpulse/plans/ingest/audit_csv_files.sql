-- uses: split_lines
WITH known(file_name, expected) AS (
    VALUES ('dataset.csv', ['ts', 'server_id', 'cpu_pct', 'mem_pct', 'net_in', 'net_out', 'disk_io']),
           ('cpu_data.csv', ['ts', 'server_id', 'cpu_pct']),
           ('mem_data.csv', ['ts', 'server_id', 'mem_pct']),
           ('net_data.csv', ['ts', 'server_id', 'net_in', 'net_out']),
           ('disk_data.csv', ['ts', 'server_id', 'disk_io'])
)
SELECT file_path,
       CASE WHEN expected IS NULL THEN 'unknown_file'
            WHEN names = expected THEN 'exact'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS header_status,
       count(*) - 1 AS data_lines,
       count(*) FILTER (NOT is_header AND line_text = '') AS blank_lines,
       count(*) FILTER (NOT is_header AND line_text <> '' AND line_text = header) AS repeated_headers,
       count(*) FILTER (line_text NOT IN ('', header) AND (len(cells) = len(names)) IS NOT TRUE)
           AS malformed_lines
FROM split_lines LEFT JOIN known USING (file_name)
GROUP BY ALL
