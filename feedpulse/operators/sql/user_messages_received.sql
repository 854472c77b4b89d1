-- Messages received and distinct senders per receiver on day d.
WITH m AS (
  SELECT *, timezone('UTC', time) AS t FROM message_actions
)
SELECT CAST(t AS DATE) AS event_date,
       receiver_id AS user_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_received,
       CAST(count(*) AS BIGINT) AS messages_received
FROM m
WHERE CAST(t AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE) - 1
  AND t < TIMESTAMP '$as_of'
  AND receiver_id IS NOT NULL
GROUP BY ALL
