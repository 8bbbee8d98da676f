-- uses: disk_readings, dated_messages
WITH compacted AS (
    SELECT server_id, sample_time, max(disk_io) AS disk_io FROM disk_readings GROUP BY ALL
), newest AS (
    SELECT server_id, event_time AS sample_time, disk_io
    FROM dated_messages
    WHERE topic = 'topic-disk'
    QUALIFY row_number() OVER (
        PARTITION BY server_id, event_time ORDER BY broker_ts DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT server_id, sample_time,
       if(newest.server_id IS NULL, compacted.disk_io, newest.disk_io) AS disk_io,
       CASE WHEN compacted.server_id IS NULL THEN 'inserted'
            WHEN newest.server_id IS NOT NULL AND newest.disk_io IS DISTINCT FROM compacted.disk_io
            THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM compacted FULL JOIN newest USING (server_id, sample_time)
