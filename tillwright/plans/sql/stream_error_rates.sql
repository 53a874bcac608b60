WITH covered AS (
    SELECT cluster_id, failed,
           timezone('UTC', date_trunc('minute', timezone('UTC', ts)) - to_minutes(unnest(range(5)))) AS window_start
    FROM (SELECT DISTINCT snapshot_id, cluster_id, ts, failed FROM cluster_snapshots)
)
SELECT cluster_id, window_start, count(*) AS probes, count(*) FILTER (failed) AS errors,
       100 * errors / probes AS error_pct
FROM covered
GROUP BY cluster_id, window_start
