-- The points of as_of's weekday and quarter-hour, for each metric.
WITH cur AS (SELECT time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '$as_of') AS b)
SELECT m.* FROM ($sql_bucket_metrics_all) m, cur
WHERE m.week_day = isodow(cur.b) AND m.hour = hour(cur.b) AND m.minute = minute(cur.b)
