WITH probes AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           CASE WHEN failed THEN 'error' WHEN http_status = 200 THEN 'online' ELSE 'offline' END AS status
    FROM cluster_snapshots
), numbered AS (
    SELECT *, count(*) FILTER (status = 'online') OVER in_time AS run, lead(ts) OVER in_time AS next_ts
    FROM probes
    WINDOW in_time AS (PARTITION BY cluster_id, service ORDER BY ts, snapshot_id)
)
SELECT first(snapshot_id ORDER BY ts, snapshot_id) AS first_snapshot_id, cluster_id, service, min(ts) AS started_at,
       last(next_ts ORDER BY ts, snapshot_id) AS recovered_at, count(*) AS probes,
       count(*) FILTER (status = 'error') AS errors,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM numbered
WHERE status <> 'online'
GROUP BY cluster_id, service, run
