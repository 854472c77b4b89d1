-- What each log holds per day.
SELECT 'feed_actions' AS table_name, CAST(time AS DATE) AS event_date, count(*) AS rows,
       count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time
FROM feed_actions GROUP BY ALL
UNION ALL
SELECT 'message_actions', CAST(time AS DATE), count(*), count(DISTINCT user_id), min(time), max(time)
FROM message_actions GROUP BY ALL
