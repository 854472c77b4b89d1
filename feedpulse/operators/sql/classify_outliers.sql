-- The verdict on each metric's point in the bucket holding as_of.
WITH cur AS (SELECT time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '$as_of') AS b),
md AS ($sql_median_deviation),
fe AS ($sql_iqr_fences),
j AS (
  SELECT md.name, md.date, md.metric, fe.q1, fe.q3, fe.inner_low, fe.inner_high, fe.outer_low, fe.outer_high,
         md.median, md.med_diff
  FROM md JOIN cur ON md.date = timezone('UTC', cur.b)
  LEFT JOIN fe ON fe.name = md.name AND fe.week_day = md.week_day AND fe.hour = md.hour AND fe.minute = md.minute
),
t AS (
  SELECT *, (med_diff <= -0.5 OR med_diff >= 0.5 OR (median = 0 AND metric > 0)) AS passes FROM j
)
SELECT name, date, metric, q1, q3, inner_low, inner_high, outer_low, outer_high, median, med_diff,
       CASE WHEN passes AND (metric <= outer_low OR metric >= outer_high) THEN 'probable'
            WHEN passes AND (metric <= inner_low OR metric >= inner_high) THEN 'possible' END AS severity
FROM t
