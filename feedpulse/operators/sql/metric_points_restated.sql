-- Points whose reports do not all carry the same value (null equal only to null).
WITH r AS (
  SELECT *,
         first_value(value) OVER (PARTITION BY shard, name, bucket_start ORDER BY reported_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fv,
         last_value(value) OVER (PARTITION BY shard, name, bucket_start ORDER BY reported_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lv
  FROM metric_points
)
SELECT shard, name, bucket_start, any_value(fv) AS first_value, any_value(lv) AS latest_value,
       CAST(count(*) AS BIGINT) AS reports, min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM r
GROUP BY shard, name, bucket_start
HAVING count(DISTINCT coalesce(CAST(value AS VARCHAR), 'null')) > 1
