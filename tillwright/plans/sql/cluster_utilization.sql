WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
), paths (service, total_path, used_path) AS (
    VALUES ('hdfs', '$.beans[0].CapacityTotal', '$.beans[0].CapacityUsed'),
           ('yarn', '$.clusterMetrics.totalMB', '$.clusterMetrics.allocatedMB'),
           ('spark', '$.cores', '$.coresused')
), readings AS (
    SELECT snapshot_id, cluster_id, ts, service,
           if(json_type(answer, total_path) LIKE '%BIGINT', try_cast(answer ->> total_path AS BIGINT), NULL) AS total,
           if(json_type(answer, used_path) LIKE '%BIGINT', try_cast(answer ->> used_path AS BIGINT), NULL) AS used
    FROM answers JOIN paths USING (service)
)
SELECT cluster_id, service, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
       count(*) AS readings, avg(used / total * 100) AS avg_used_pct, max(used / total * 100) AS peak_used_pct
FROM readings
WHERE used IS NOT NULL AND total > 0
GROUP BY ALL
