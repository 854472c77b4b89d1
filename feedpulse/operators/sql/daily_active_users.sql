-- Distinct users of the feed or the messenger (senders) per day, from W0.
WITH a AS (
  SELECT user_id, timezone('UTC', time) AS t FROM feed_actions
  UNION ALL
  SELECT user_id, timezone('UTC', time) FROM message_actions
)
SELECT CAST(week(CAST(t AS DATE)) AS INTEGER) AS iso_week,
       CAST(isodow(CAST(t AS DATE)) AS INTEGER) AS day_of_week,
       CAST(t AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau
FROM a
WHERE t < TIMESTAMP '$as_of'
  AND CAST(t AS DATE) >= CAST(date_trunc('week', CAST(TIMESTAMP '$as_of' AS DATE) - 8) AS DATE)
GROUP BY 1, 2, 3
