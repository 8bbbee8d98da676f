-- uses: flood_onsets
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT server_id, list(time_bucket(INTERVAL 10 SECONDS, onset_time)) OVER (
               PARTITION BY server_id ORDER BY onset_time ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM flood_onsets
), links AS MATERIALIZED (
    SELECT DISTINCT one.server_id AS near, other.server_id AS far
    FROM runs AS one JOIN runs AS other USING (run)
    WHERE len(run) = 3
), reachable AS (
    SELECT server_id, server_id AS member FROM flood_onsets
    UNION
    SELECT server_id, far FROM reachable JOIN links ON near = member
)
SELECT server_id, onsets, min(member) AS group_id, count(*) AS group_size
FROM reachable JOIN (SELECT server_id, count(*) AS onsets FROM flood_onsets GROUP BY ALL) USING (server_id)
GROUP BY server_id, onsets
