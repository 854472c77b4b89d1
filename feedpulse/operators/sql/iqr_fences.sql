-- Quartiles and fences per (name, week_day, hour, minute) over non-null metrics.
WITH q AS (
  SELECT name, week_day, hour, minute,
         quantile_cont(metric, 0.25) AS q1, quantile_cont(metric, 0.75) AS q3
  FROM ($sql_bucket_metrics_all)
  WHERE metric IS NOT NULL
  GROUP BY ALL
)
SELECT name, week_day, hour, minute, q1, q3, q3 - q1 AS iqr,
       q1 - 1.5 * (q3 - q1) AS inner_low, q3 + 1.5 * (q3 - q1) AS inner_high,
       q1 - 3 * (q3 - q1) AS outer_low, q3 + 3 * (q3 - q1) AS outer_high
FROM q
