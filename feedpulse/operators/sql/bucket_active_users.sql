-- Distinct active users (feed users and senders) per UTC quarter-hour.
WITH a AS (
  SELECT user_id, timezone('UTC', time) AS t FROM feed_actions
  UNION ALL
  SELECT user_id, timezone('UTC', time) FROM message_actions
),
b AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, t) AS b, count(DISTINCT user_id) AS n
  FROM a WHERE t < TIMESTAMP '$as_of' GROUP BY 1
)
SELECT CAST(isodow(b) AS INTEGER) AS week_day, CAST(hour(b) AS INTEGER) AS hour, CAST(minute(b) AS INTEGER) AS minute,
       timezone('UTC', b) AS date, CAST(n AS DOUBLE) AS metric
FROM b
