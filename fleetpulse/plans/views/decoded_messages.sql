-- Every message with its fields and, if it is ill-formed, the reason.
-- DuckDB's JSON also takes NaN, infinities and trailing commas, which are ruled out here by pattern.
WITH checked AS (
    SELECT *,
           CASE topic WHEN 'topic-cpu' THEN ['cpu_pct'] WHEN 'topic-mem' THEN ['mem_pct']
                      WHEN 'topic-net' THEN ['net_in', 'net_out'] WHEN 'topic-disk' THEN ['disk_io']
           END AS metrics,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i)nan|inf|,\s*[}\]]')
                THEN payload END AS object
    FROM topic_messages
), listed AS (
    -- Reversed, so that of a field given twice the last is found first.
    SELECT *, list_reverse(json_keys(object)) AS names,
           list_reverse(json_type(object, '$.*')) AS kinds,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM checked
)
SELECT topic, partition_id, msg_offset, broker_ts, payload,
       texts[list_position(names, 'ts')] AS ts,
       texts[list_position(names, 'server_id')] AS server_id,
       TRY_CAST(if('cpu_pct' IN metrics, texts[list_position(names, 'cpu_pct')], NULL) AS DOUBLE) AS cpu_pct,
       TRY_CAST(if('mem_pct' IN metrics, texts[list_position(names, 'mem_pct')], NULL) AS DOUBLE) AS mem_pct,
       TRY_CAST(if('net_in' IN metrics, texts[list_position(names, 'net_in')], NULL) AS DOUBLE) AS net_in,
       TRY_CAST(if('net_out' IN metrics, texts[list_position(names, 'net_out')], NULL) AS DOUBLE) AS net_out,
       TRY_CAST(if('disk_io' IN metrics, texts[list_position(names, 'disk_io')], NULL) AS DOUBLE) AS disk_io,
       CASE WHEN metrics IS NULL THEN 'unknown_topic'
            WHEN object IS NULL THEN 'not_json_object'
            WHEN NOT list_has_all(names, ['ts', 'server_id'] || metrics) THEN 'missing_field'
            WHEN kinds[list_position(names, 'ts')] <> 'VARCHAR'
              OR kinds[list_position(names, 'server_id')] <> 'VARCHAR'
              OR NOT list_bool_and(list_transform(metrics, lambda metric:
                     kinds[list_position(names, metric)] = 'NULL'
                     OR kinds[list_position(names, metric)] IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     AND coalesce(isfinite(TRY_CAST(texts[list_position(names, metric)] AS DOUBLE)), false)))
            THEN 'bad_value'
       END AS reason
FROM listed
