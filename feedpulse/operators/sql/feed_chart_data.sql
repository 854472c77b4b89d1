-- The feed report's four chart series: one row per panel and day.
WITH d AS (
$sql_feed_daily_metrics
)
SELECT 'dau' AS panel, date, CAST(dau AS DOUBLE) AS value FROM d
UNION ALL SELECT 'views', date, CAST(views AS DOUBLE) FROM d
UNION ALL SELECT 'ctr', date, ctr FROM d
UNION ALL SELECT 'likes', date, CAST(likes AS DOUBLE) FROM d
