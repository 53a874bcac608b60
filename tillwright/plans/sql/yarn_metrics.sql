WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
    WHERE service = 'yarn'
), metrics AS (
    SELECT snapshot_id, cluster_id, ts,
           list_transform(
               json_extract(answer -> '$.clusterMetrics', [
                   'totalMB', 'allocatedMB', 'availableMB', 'totalVirtualCores',
                   'allocatedVirtualCores', 'availableVirtualCores', 'activeNodes', 'lostNodes',
                   'unhealthyNodes'
               ]),
               lambda field: if(json_type(field) LIKE '%BIGINT', try_cast(field AS BIGINT), NULL)
           ) AS f
    FROM answers
)
SELECT snapshot_id, cluster_id, ts,
       f[1] AS total_memory, f[2] AS used_memory, f[3] AS available_memory, f[4] AS total_cores,
       f[5] AS used_cores, f[6] AS available_cores, f[7] AS active_nodes, f[8] AS lost_nodes,
       f[9] AS unhealthy_nodes,
       try_cast(total_memory::HUGEINT * 1048576 AS BIGINT) AS total_memory_bytes,
       try_cast(used_memory::HUGEINT * 1048576 AS BIGINT) AS used_memory_bytes,
       lost_nodes > 0 AS has_lost_nodes
FROM metrics
