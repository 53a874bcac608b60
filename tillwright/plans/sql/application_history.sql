WITH answers AS (
    SELECT cluster_id, ts, if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
    WHERE service = 'spark'
), listed (cluster_id, ts, finished, app) AS (
    SELECT cluster_id, ts, false, unnest(json_extract(answer, '$.activeapps[*]')) FROM answers
    UNION ALL
    SELECT cluster_id, ts, true, unnest(json_extract(answer, '$.completedapps[*]')) FROM answers
)
SELECT cluster_id, app ->> 'id' AS app_id, min(ts) FILTER (NOT finished) AS started_at,
       min(ts) FILTER (finished) AS finished_at, if(bool_or(finished), 'completed', 'running') AS status,
       if(finished_at >= started_at, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6, NULL) AS duration_seconds
FROM listed
WHERE json_type(app, 'id') = 'VARCHAR'
GROUP BY cluster_id, app_id
