-- First active day per (user_id, source) over both logs (senders for messages).
WITH a AS (
  SELECT user_id, source, timezone('UTC', time) AS t FROM feed_actions
  UNION ALL
  SELECT user_id, source, timezone('UTC', time) FROM message_actions
)
SELECT user_id, source, min(CAST(t AS DATE)) AS reg_day
FROM a
WHERE t < TIMESTAMP '$as_of'
GROUP BY user_id, source
