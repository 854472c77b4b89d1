-- Daily feed users over feed users of [as_of - 30 days, D 00:00), rounded half to even.
WITH w AS (
  SELECT user_id, timezone('UTC', time) AS t FROM feed_actions
  WHERE timezone('UTC', time) >= TIMESTAMP '$as_of' - INTERVAL 30 DAY
    AND timezone('UTC', time) < CAST(CAST(TIMESTAMP '$as_of' AS DATE) AS TIMESTAMP)
    AND timezone('UTC', time) < TIMESTAMP '$as_of'
),
total AS (SELECT count(DISTINCT user_id) AS window_users FROM w)
SELECT CAST(t AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(any_value(total.window_users) AS BIGINT) AS window_users,
       ((count(DISTINCT user_id) * 100) // any_value(total.window_users) + CASE WHEN 2 * ((count(DISTINCT user_id) * 100) % any_value(total.window_users)) > any_value(total.window_users) OR (2 * ((count(DISTINCT user_id) * 100) % any_value(total.window_users)) = any_value(total.window_users) AND ((count(DISTINCT user_id) * 100) // any_value(total.window_users)) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS sticky_factor
FROM w, total
GROUP BY 1
