WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
    WHERE service = 'spark'
), listed AS (
    SELECT snapshot_id, cluster_id, ts, unnest(json_extract(answer, '$.workers[*]')) AS worker,
           generate_subscripts(json_extract(answer, '$.workers[*]'), 1) AS place
    FROM answers
)
SELECT cluster_id, worker ->> 'id' AS worker_id, count(DISTINCT snapshot_id) AS sightings,
       min(ts) AS first_seen, max(ts) AS last_seen,
       last(if(json_type(worker, 'state') = 'VARCHAR', worker ->> 'state', NULL) ORDER BY ts, snapshot_id, place)
           AS last_state
FROM listed
WHERE json_type(worker, 'id') = 'VARCHAR'
GROUP BY ALL
