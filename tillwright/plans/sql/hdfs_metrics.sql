WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
    WHERE service = 'hdfs'
), metrics AS (
    SELECT snapshot_id, cluster_id, ts,
           list_transform(
               json_extract(answer -> '$.beans[0]', [
                   'CapacityTotal', 'CapacityUsed', 'CapacityRemaining', 'FilesTotal',
                   'BlocksTotal', 'MissingBlocks', 'CorruptBlocks'
               ]),
               lambda field: if(json_type(field) LIKE '%BIGINT', try_cast(field AS BIGINT), NULL)
           ) AS f
    FROM answers
)
SELECT snapshot_id, cluster_id, ts,
       f[1] AS total_capacity, f[2] AS used_capacity, f[3] AS available_capacity, f[4] AS files_and_directories,
       f[5] AS blocks, f[6] AS missing_blocks, f[7] AS corrupt_blocks,
       if(f[1] > 0, try_cast((200 * f[2]::HUGEINT + f[1]) // (2 * f[1]::HUGEINT) AS BIGINT), NULL) AS used_pct,
       missing_blocks > 0 AS has_missing_blocks
FROM metrics
