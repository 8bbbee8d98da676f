WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest(list_transform(range(1, len(words) - 6),
                                 lambda i: array_to_string(words[i:i + 7], ' '))) AS passage
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           length(regexp_replace(text, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *,
           (n_words < 20)::BIGINT
           + 2 * (100 * n_repeat_words > 30 * n_words)::BIGINT
           + 4 * (10 * n_symbols > n_words)::BIGINT
           + 8 * (2 * n_dup_lines > n_lines)::BIGINT
           + 16 * (word_chars < 3 * n_words)::BIGINT
           + 32 * (word_chars > 12 * n_words)::BIGINT
           + 64 * (2 * n_letters < word_chars)::BIGINT
           + 128 * (2 * n_capitals > n_letters)::BIGINT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules & 3 <> 0 AS base_failed, failed_rules & 207 = 0 AS kept,
       failed_rules, 2 AS policy_version
FROM ledger
