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
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id, service ORDER BY ts DESC, snapshot_id DESC) AS age
    FROM readings
)
SELECT cluster_id, service, snapshot_id, ts, total, used, age > 1 AS is_stale
FROM aged
WHERE total IS NOT NULL AND used IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY cluster_id, service)
