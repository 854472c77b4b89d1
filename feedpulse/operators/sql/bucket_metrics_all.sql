-- The five alerting metrics per quarter-hour in one long table.
SELECT 'dau' AS name, week_day, hour, minute, date, metric FROM ($sql_bucket_active_users)
UNION ALL
SELECT 'likes count', week_day, hour, minute, date, CAST(likes AS DOUBLE) FROM ($sql_bucket_feed_metrics)
UNION ALL
SELECT 'views count', week_day, hour, minute, date, CAST(views AS DOUBLE) FROM ($sql_bucket_feed_metrics)
UNION ALL
SELECT 'ctr', week_day, hour, minute, date, ctr FROM ($sql_bucket_feed_metrics)
UNION ALL
SELECT 'messages count', week_day, hour, minute, date, CAST(messages AS DOUBLE) FROM ($sql_bucket_messages)
