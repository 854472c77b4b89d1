-- Distinct active users (feed users and senders) per day over the whole logs.
WITH a AS (
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) FROM message_actions
)
SELECT date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau FROM a GROUP BY date
