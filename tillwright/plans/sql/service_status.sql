SELECT DISTINCT snapshot_id, cluster_id, ts, service,
       CASE WHEN failed THEN 'error' WHEN http_status = 200 THEN 'online' ELSE 'offline' END AS status
FROM cluster_snapshots
