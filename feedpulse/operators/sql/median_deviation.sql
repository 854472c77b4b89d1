-- Rolling median of the last seven weekly points in the slot, and the relative deviation.
WITH p AS (
  SELECT *,
         count(metric) OVER w AS n,
         quantile_cont(metric, 0.5) OVER w AS med
  FROM ($sql_bucket_metrics_all)
  WINDOW w AS (PARTITION BY name, week_day, hour, minute ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT name, week_day, hour, minute, date, metric,
       CASE WHEN n = 7 THEN med END AS median,
       metric / nullif(CASE WHEN n = 7 THEN med END, 0) - 1 AS med_diff
FROM p
