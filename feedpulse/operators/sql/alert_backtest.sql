-- Every point judged with its slot's history up to and including it.
WITH p AS (
  SELECT *,
         quantile_cont(metric, 0.25) OVER upto AS q1,
         quantile_cont(metric, 0.75) OVER upto AS q3,
         count(metric) OVER last7 AS n,
         quantile_cont(metric, 0.5) OVER last7 AS med
  FROM ($sql_bucket_metrics_all)
  WINDOW upto AS (PARTITION BY name, week_day, hour, minute ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         last7 AS (PARTITION BY name, week_day, hour, minute ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT name, date, metric, q1, q3, CASE WHEN n = 7 THEN med END AS median FROM p
),
t AS (
  SELECT *, metric / nullif(median, 0) - 1 AS med_diff FROM s
)
SELECT name, date, metric, q1, q3, median, med_diff,
       CASE WHEN (med_diff <= -0.5 OR med_diff >= 0.5 OR (median = 0 AND metric > 0))
                 AND (metric <= q1 - 3 * (q3 - q1) OR metric >= q3 + 3 * (q3 - q1)) THEN 'probable'
            WHEN (med_diff <= -0.5 OR med_diff >= 0.5 OR (median = 0 AND metric > 0))
                 AND (metric <= q1 - 1.5 * (q3 - q1) OR metric >= q3 + 1.5 * (q3 - q1)) THEN 'possible' END AS severity
FROM t
