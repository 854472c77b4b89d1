-- Runs of absent quarter-hours strictly inside each series.
WITH present AS (SELECT DISTINCT shard, name, bucket_start FROM metric_points),
o AS (
  SELECT *, lag(bucket_start) OVER (PARTITION BY shard, name ORDER BY bucket_start) AS prev FROM present
)
SELECT shard, name, prev + INTERVAL 15 MINUTE AS gap_start, bucket_start - INTERVAL 15 MINUTE AS gap_end,
       CAST(epoch(bucket_start - prev) / 900 - 1 AS BIGINT) AS missing
FROM o
WHERE prev IS NOT NULL AND bucket_start - prev > INTERVAL 15 MINUTE
