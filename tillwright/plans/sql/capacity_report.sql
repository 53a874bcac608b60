WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
), figures (service, figure, style, unit) AS (
    VALUES ('hdfs', 'CapacityTotal', 'bytes', 1), ('hdfs', 'CapacityUsed', 'bytes', 1),
           ('hdfs', 'CapacityRemaining', 'bytes', 1), ('hdfs', 'FilesTotal', 'grouped', 1),
           ('hdfs', 'BlocksTotal', 'grouped', 1), ('hdfs', 'MissingBlocks', 'alert', 1),
           ('yarn', 'totalMB', 'bytes', 1048576), ('yarn', 'allocatedMB', 'bytes', 1048576),
           ('yarn', 'totalVirtualCores', 'plain', 1), ('yarn', 'allocatedVirtualCores', 'plain', 1),
           ('yarn', 'activeNodes', 'plain', 1), ('yarn', 'lostNodes', 'alert', 1)
), readings AS (
    SELECT *, if(service = 'hdfs', '$.beans[0].', '$.clusterMetrics.') || figure AS path,
           if(json_type(answer, path) LIKE '%BIGINT', try_cast(answer ->> path AS BIGINT), NULL) AS reading
    FROM answers JOIN figures USING (service)
), latest AS (
    SELECT cluster_id, figure, style, arg_max(try_cast(reading::HUGEINT * unit AS BIGINT), (ts, snapshot_id)) AS amount
    FROM readings
    WHERE reading >= 0
    GROUP BY ALL
), scaled AS (
    SELECT *, least((length(bin(amount)) - 1) // 10, 4) AS step, 1::HUGEINT << (10 * step) AS size,
           (200 * amount::HUGEINT + size) // (2 * size) AS hundredths
    FROM latest
    WHERE amount > 0 OR (amount = 0 AND style <> 'alert')
)
SELECT cluster_id, figure, amount,
       CASE style
           WHEN 'bytes' THEN (hundredths // 100) || rtrim('.' || lpad((hundredths % 100)::VARCHAR, 2, '0'), '.0')
                             || ' ' || ['B', 'KB', 'MB', 'GB', 'TB'][step + 1]
           WHEN 'grouped' THEN replace(format('{:,}', amount), ',', chr(8239))
           ELSE amount::VARCHAR END AS display
FROM scaled
