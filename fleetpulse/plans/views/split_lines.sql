-- Every line with its unquoted cells, null if its quotes are broken, beside its file's header.
WITH split AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN list_transform(
                    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                    lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell))
           END AS cells
    FROM csv_lines
)
SELECT *, row_number() OVER file = 1 AS is_header,
       first_value(line_text) OVER file AS header, first_value(cells) OVER file AS names
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
