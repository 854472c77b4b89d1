-- Alert counts per detector parameter set and metric over the whole backtest.
WITH p AS (
  SELECT *,
         quantile_cont(metric, 0.25) OVER upto AS q1,
         quantile_cont(metric, 0.75) OVER upto AS q3,
         count(metric) OVER last5 AS n5, quantile_cont(metric, 0.5) OVER last5 AS m5,
         count(metric) OVER last7 AS n7, quantile_cont(metric, 0.5) OVER last7 AS m7
  FROM ($sql_bucket_metrics_all)
  WINDOW upto AS (PARTITION BY name, week_day, hour, minute ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         last5 AS (PARTITION BY name, week_day, hour, minute ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         last7 AS (PARTITION BY name, week_day, hour, minute ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
grid AS (
  SELECT i AS inner_k, o AS outer_k, w AS win, th
  FROM (VALUES (1.5), (2.0)) a(i), (VALUES (3.0), (4.0)) b(o), (VALUES (5), (7)) c(w), (VALUES (0.3), (0.5)) d(th)
),
j AS (
  SELECT g.*, p.name, p.metric, p.q1, p.q3,
         CASE WHEN g.win = 5 THEN (CASE WHEN n5 = 5 THEN m5 END) ELSE (CASE WHEN n7 = 7 THEN m7 END) END AS median
  FROM p, grid g
),
v AS (
  SELECT *, metric / nullif(median, 0) - 1 AS med_diff FROM j
),
s AS (
  SELECT *,
         CASE WHEN (med_diff <= -th OR med_diff >= th OR (median = 0 AND metric > 0))
                   AND (metric <= q1 - outer_k * (q3 - q1) OR metric >= q3 + outer_k * (q3 - q1)) THEN 'probable'
              WHEN (med_diff <= -th OR med_diff >= th OR (median = 0 AND metric > 0))
                   AND (metric <= q1 - inner_k * (q3 - q1) OR metric >= q3 + inner_k * (q3 - q1)) THEN 'possible' END AS severity
  FROM v
)
SELECT CAST(inner_k AS DOUBLE) AS inner, CAST(outer_k AS DOUBLE) AS outer, CAST(win AS INTEGER) AS window,
       CAST(th AS DOUBLE) AS threshold, name,
       CAST(count(*) FILTER (WHERE severity = 'probable') AS BIGINT) AS probable,
       CAST(count(*) FILTER (WHERE severity = 'possible') AS BIGINT) AS possible
FROM s
GROUP BY ALL
