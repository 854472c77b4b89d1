-- Senders of day d with their sent counters and received counters (0 when none).
WITH m AS (
  SELECT *, timezone('UTC', time) AS t FROM message_actions
  WHERE CAST(timezone('UTC', time) AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE) - 1
    AND timezone('UTC', time) < TIMESTAMP '$as_of'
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
)
SELECT s.event_date, s.user_id,
       CAST(s.users_sent AS BIGINT) AS users_sent,
       CAST(s.messages_sent AS BIGINT) AS messages_sent,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received
FROM sent s LEFT JOIN received r ON s.user_id = r.user_id AND s.event_date = r.event_date
