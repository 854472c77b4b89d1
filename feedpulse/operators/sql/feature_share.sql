-- Per day from W0: shares of active users who used the feed and who sent messages.
WITH f AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS dt FROM feed_actions
  WHERE timezone('UTC', time) < TIMESTAMP '$as_of'
    AND CAST(timezone('UTC', time) AS DATE) >= CAST(date_trunc('week', CAST(TIMESTAMP '$as_of' AS DATE) - 8) AS DATE)
),
m AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS dt FROM message_actions
  WHERE timezone('UTC', time) < TIMESTAMP '$as_of'
    AND CAST(timezone('UTC', time) AS DATE) >= CAST(date_trunc('week', CAST(TIMESTAMP '$as_of' AS DATE) - 8) AS DATE)
),
users AS (SELECT user_id, dt FROM f UNION SELECT user_id, dt FROM m)
SELECT u.dt,
       CAST(count(f.user_id) AS DOUBLE) / count(*) AS feed_share,
       CAST(count(m.user_id) AS DOUBLE) / count(*) AS message_share
FROM users u
LEFT JOIN f ON f.user_id = u.user_id AND f.dt = u.dt
LEFT JOIN m ON m.user_id = u.user_id AND m.dt = u.dt
GROUP BY u.dt
