-- Messages sent and distinct receivers per sender on day d.
WITH m AS (
  SELECT *, timezone('UTC', time) AS t FROM message_actions
)
SELECT CAST(t AS DATE) AS event_date,
       user_id,
       CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent,
       CAST(count(receiver_id) AS BIGINT) AS messages_sent
FROM m
WHERE CAST(t AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE) - 1
  AND t < TIMESTAMP '$as_of'
GROUP BY ALL
