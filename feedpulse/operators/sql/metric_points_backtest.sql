-- Every current point judged with its slot's history up to and including it.
WITH cur AS ($sql_metric_points_latest),
p AS (
  SELECT shard, name, bucket_start, value,
         quantile_cont(value, 0.25) OVER upto AS q1,
         quantile_cont(value, 0.75) OVER upto AS q3,
         count(value) OVER last7 AS n,
         quantile_cont(value, 0.5) OVER last7 AS med
  FROM cur
  WINDOW upto AS (PARTITION BY shard, name, isodow(timezone('UTC', bucket_start)), hour(timezone('UTC', bucket_start)), minute(timezone('UTC', bucket_start))
                  ORDER BY bucket_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         last7 AS (PARTITION BY shard, name, isodow(timezone('UTC', bucket_start)), hour(timezone('UTC', bucket_start)), minute(timezone('UTC', bucket_start))
                  ORDER BY bucket_start ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
t AS (
  SELECT shard, name, bucket_start, value, q1, q3, CASE WHEN n = 7 THEN med END AS median FROM p
),
d AS (SELECT *, value / nullif(median, 0) - 1 AS med_diff FROM t)
SELECT shard, name, bucket_start, value, q1, q3, median, med_diff,
       CASE WHEN (med_diff <= -0.5 OR med_diff >= 0.5 OR (median = 0 AND value > 0))
                 AND (value <= q1 - 3 * (q3 - q1) OR value >= q3 + 3 * (q3 - q1)) THEN 'probable'
            WHEN (med_diff <= -0.5 OR med_diff >= 0.5 OR (median = 0 AND value > 0))
                 AND (value <= q1 - 1.5 * (q3 - q1) OR value >= q3 + 1.5 * (q3 - q1)) THEN 'possible' END AS severity
FROM d
