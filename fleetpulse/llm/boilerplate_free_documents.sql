WITH pages AS (
    SELECT DISTINCT source, coalesce(text, '') AS page FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT source, page, site_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (
            SELECT *, string_split(page, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS site_pages
            FROM pages
        )
    )
), judged AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS containing,
           bare <> '' AND containing >= 3 AND containing / site_pages > 0.01 AS is_boilerplate
    FROM lines
), cleaned AS (
    SELECT source, page, count(*) FILTER (is_boilerplate) AS n_dropped_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS rest
    FROM judged
    GROUP BY source, page
)
SELECT doc_id, if(text IS NULL, NULL, rest) AS text, lang, documents.source,
       if(documents.text IS NULL, NULL, length(rest)) AS n_chars, n_dropped_lines
FROM documents JOIN cleaned
  ON documents.source IS NOT DISTINCT FROM cleaned.source AND coalesce(documents.text, '') = page
