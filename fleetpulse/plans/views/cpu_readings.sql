-- Landed rows with a server and a valid time; a reading that is not finite is null.
SELECT server_id,
       TRY_CAST('2025-03-14 ' || ts AS TIMESTAMP) AS sample_time,
       CASE WHEN isfinite(cpu_pct) THEN cpu_pct END AS cpu_pct
FROM cpu_data
WHERE server_id <> '' AND regexp_full_match(ts, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
