WITH answers AS (
    SELECT DISTINCT snapshot_id, cluster_id, ts, service,
           if(NOT failed AND json_valid(payload), payload, NULL) AS answer
    FROM cluster_snapshots
    WHERE service = 'hdfs'
), figures AS (
    SELECT snapshot_id, cluster_id, ts, answer -> '$.beans[0]' AS bean,
           if(json_type(bean, 'CapacityUsed') LIKE '%BIGINT',
              try_cast(bean ->> 'CapacityUsed' AS BIGINT), NULL) AS used,
           if(json_type(bean, 'CapacityTotal') LIKE '%BIGINT',
              try_cast(bean ->> 'CapacityTotal' AS BIGINT), NULL) AS total
    FROM answers
), fits AS (
    SELECT cluster_id, count(*) AS readings, arg_max(used, (ts, snapshot_id)) AS used_capacity,
           arg_max(total, (ts, snapshot_id)) AS total_capacity, regr_slope(used, epoch_us(ts)) * 86400e6 AS slope
    FROM figures
    WHERE used IS NOT NULL AND total > 0
    GROUP BY cluster_id
    HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= 86400e6
)
SELECT * EXCLUDE (slope), if(abs(slope) < 1, 0, slope) AS growth_per_day,
       if(slope >= 1, greatest((total_capacity::HUGEINT - used_capacity) / slope, 0), NULL) AS days_until_full
FROM fits
