-- Feed users of day d per profile, with their message counters (0 when they sent nothing).
WITH f AS (
  SELECT *, timezone('UTC', time) AS t FROM feed_actions
  WHERE CAST(timezone('UTC', time) AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE) - 1
    AND timezone('UTC', time) < TIMESTAMP '$as_of'
),
m AS (
  SELECT *, timezone('UTC', time) AS t FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE) - 1
    AND timezone('UTC', time) < TIMESTAMP '$as_of'
),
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
  SELECT s.event_date, s.user_id, s.users_sent, s.messages_sent,
         coalesce(r.users_received, 0) AS users_received,
         coalesce(r.messages_received, 0) AS messages_received
  FROM sent s LEFT JOIN received r ON s.user_id = r.user_id AND s.event_date = r.event_date
)
SELECT a.event_date, a.user_id, a.gender, a.age, a.os,
       CAST(a.likes AS BIGINT) AS likes, CAST(a.views AS BIGINT) AS views,
       CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(s.users_received, 0) AS BIGINT) AS users_received,
       CAST(coalesce(s.messages_received, 0) AS BIGINT) AS messages_received
FROM actions a LEFT JOIN senders s ON a.user_id = s.user_id AND a.event_date = s.event_date
