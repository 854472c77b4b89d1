-- The current value of every metric point: its report with the greatest reported_at.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY shard, name, bucket_start ORDER BY reported_at DESC) AS rn,
         count(*) OVER (PARTITION BY shard, name, bucket_start) AS reports
  FROM metric_points
  WHERE reported_at <= TIMESTAMPTZ '$known_at+00'
)
SELECT shard, name, bucket_start, value, reported_at, CAST(reports AS BIGINT) AS reports
FROM r WHERE rn = 1
