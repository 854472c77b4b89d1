-- Engagement by os, gender and age for every day with feed rows, over the whole logs.
WITH uda AS (
  WITH f AS (SELECT *, timezone('UTC', time) AS t FROM feed_actions),
  m AS (SELECT *, timezone('UTC', time) AS t FROM message_actions),
  actions AS (
    SELECT CAST(t AS DATE) AS event_date, user_id,
           CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender, age, os,
           count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
    FROM f GROUP BY ALL
  ),
  sent AS (
    SELECT CAST(t AS DATE) AS event_date, user_id,
           count(DISTINCT receiver_id) AS users_sent, count(receiver_id) AS messages_sent
    FROM m GROUP BY ALL
  ),
  received AS (
    SELECT CAST(t AS DATE) AS event_date, receiver_id AS user_id,
           count(DISTINCT user_id) AS users_received, count(*) AS messages_received
    FROM m WHERE receiver_id IS NOT NULL GROUP BY ALL
  ),
  senders AS (
    SELECT s.*, coalesce(r.users_received, 0) AS users_received, coalesce(r.messages_received, 0) AS messages_received
    FROM sent s LEFT JOIN received r USING (user_id, event_date)
  )
  SELECT a.*, coalesce(s.users_sent, 0) AS users_sent, coalesce(s.messages_sent, 0) AS messages_sent,
         coalesce(s.users_received, 0) AS users_received, coalesce(s.messages_received, 0) AS messages_received
  FROM actions a LEFT JOIN senders s USING (user_id, event_date)
),
stacked AS (
  SELECT event_date, 'os' AS dimension, os AS dimension_value, * EXCLUDE (event_date) FROM uda WHERE os IS NOT NULL
  UNION ALL
  SELECT event_date, 'gender', gender, * EXCLUDE (event_date) FROM uda
  UNION ALL
  SELECT event_date, 'age', CAST(age AS VARCHAR), * EXCLUDE (event_date) FROM uda WHERE age IS NOT NULL
)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM stacked
GROUP BY event_date, dimension, dimension_value
