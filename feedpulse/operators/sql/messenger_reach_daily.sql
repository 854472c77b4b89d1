-- Per day: messages, distinct senders, receivers and sender-receiver pairs, and the share sent to oneself.
WITH m AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM message_actions)
SELECT date,
       CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(count(DISTINCT receiver_id) AS BIGINT) AS receivers,
       CAST(count(DISTINCT (user_id, receiver_id)) FILTER (WHERE receiver_id IS NOT NULL) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE user_id = receiver_id) AS DOUBLE) / count(*) AS self_share
FROM m
GROUP BY date
