-- A first-seen table merged from every day of both logs equals first-seen over all rows.
WITH a AS (
  SELECT user_id, source, timezone('UTC', time) AS t FROM feed_actions
  UNION ALL
  SELECT user_id, source, timezone('UTC', time) FROM message_actions
)
SELECT user_id, source, min(CAST(t AS DATE)) AS reg_day
FROM a
GROUP BY user_id, source
