WITH probes AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           CASE WHEN failed THEN 'error' WHEN http_status = 200 THEN 'online' ELSE 'offline' END AS status
    FROM cluster_snapshots
)
SELECT snapshot_id, cluster_id, service, ts,
       lag(status, 1, 'loading') OVER (PARTITION BY cluster_id, service ORDER BY ts, snapshot_id) AS old_status,
       status AS new_status
FROM probes
QUALIFY old_status <> new_status
