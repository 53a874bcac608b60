WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
    WHERE service = 'spark'
), metrics AS (
    SELECT snapshot_id, cluster_id, ts,
           list_transform(
               json_extract(answer -> '$', [
                   'aliveworkers', 'cores', 'coresused', 'memory',
                   'memoryused'
               ]),
               lambda field: if(json_type(field) LIKE '%BIGINT', try_cast(field AS BIGINT), NULL)
           ) AS f, answer
    FROM answers
)
SELECT snapshot_id, cluster_id, ts,
       if(json_type(answer, 'status') = 'VARCHAR', answer ->> 'status', NULL) AS status,
       if(json_type(answer, 'workers') = 'ARRAY', json_array_length(answer, 'workers'), NULL)::BIGINT
           AS workers,
       f[1] AS alive_workers, f[2] AS cores, f[3] AS cores_used, f[4] AS memory, f[5] AS memory_used,
       if(json_type(answer, 'activeapps') = 'ARRAY', json_array_length(answer, 'activeapps'), NULL)::BIGINT
           AS active_apps,
       if(json_type(answer, 'completedapps') = 'ARRAY', json_array_length(answer, 'completedapps'), NULL)::BIGINT
           AS completed_apps
FROM metrics
