-- Quartiles and fences per (shard, name, weekday, hour, minute) over current values.
WITH cur AS ($sql_metric_points_latest),
s AS (
  SELECT shard, name, CAST(isodow(timezone('UTC', bucket_start)) AS INTEGER) AS week_day,
         CAST(hour(timezone('UTC', bucket_start)) AS INTEGER) AS hour,
         CAST(minute(timezone('UTC', bucket_start)) AS INTEGER) AS minute,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM cur WHERE value IS NOT NULL GROUP BY ALL
)
SELECT shard, name, week_day, hour, minute, q1, q3,
       q1 - 1.5 * (q3 - q1) AS inner_low, q3 + 1.5 * (q3 - q1) AS inner_high,
       q1 - 3 * (q3 - q1) AS outer_low, q3 + 3 * (q3 - q1) AS outer_high
FROM s
