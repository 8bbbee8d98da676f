-- uses: split_lines
-- The non-empty lines after a header, with each cell as text and as a number.
SELECT file_path, file_name, line_no, header, names,
       if(len(cells) = len(names), list_transform(cells, lambda cell: nullif(cell, '')), NULL) AS texts,
       if(len(cells) = len(names), list_transform(cells, lambda cell:
           CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END), NULL) AS numbers
FROM split_lines
WHERE NOT is_header AND line_text <> ''
