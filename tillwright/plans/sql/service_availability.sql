WITH probes AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           CASE WHEN failed THEN 'error' WHEN http_status = 200 THEN 'online' ELSE 'offline' END AS status
    FROM cluster_snapshots
), spaced AS (
    SELECT *, timezone('UTC', ts)::DATE AS day,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY cluster_id, service, day ORDER BY ts) AS gap
    FROM probes
)
SELECT cluster_id, service, day, count(*) AS probes, count(*) FILTER (status = 'online') AS online_probes,
       count(*) FILTER (status = 'error') AS error_probes, count(*) FILTER (status = 'offline') AS offline_probes,
       100 * online_probes / count(*) AS availability_pct, max(gap) / 1e6 AS longest_gap_seconds
FROM spaced
GROUP BY cluster_id, service, day
