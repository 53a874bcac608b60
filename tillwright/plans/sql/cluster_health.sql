WITH probes AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           CASE WHEN failed THEN 'error' WHEN http_status = 200 THEN 'online' ELSE 'offline' END AS status
    FROM cluster_snapshots
), latest AS (
    SELECT cluster_id,
           coalesce(arg_max(status, (ts, snapshot_id)) FILTER (service = 'hdfs'), 'loading') AS hdfs,
           coalesce(arg_max(status, (ts, snapshot_id)) FILTER (service = 'yarn'), 'loading') AS yarn,
           coalesce(arg_max(status, (ts, snapshot_id)) FILTER (service = 'spark'), 'loading') AS spark,
           coalesce(arg_max(status, (ts, snapshot_id)) FILTER (service = 'mongodb'), 'loading') AS mongodb
    FROM probes
    GROUP BY cluster_id
)
SELECT *,
       CASE WHEN list_distinct([hdfs, yarn, spark, mongodb]) = ['online'] THEN 'online'
            WHEN 'error' IN (hdfs, yarn, spark, mongodb) THEN 'error'
            ELSE 'loading' END AS overall
FROM latest
