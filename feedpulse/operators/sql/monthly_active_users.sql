-- Distinct feed users per calendar month.
SELECT CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS mau
FROM feed_actions
WHERE timezone('UTC', time) < TIMESTAMP '$as_of'
GROUP BY 1
