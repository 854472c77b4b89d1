-- Distinct feed users per Monday week, from W0 = the Monday of D - 8 days.
SELECT CAST(date_trunc('week', timezone('UTC', time)) AS DATE) AS week,
       CAST(count(DISTINCT user_id) AS BIGINT) AS wau
FROM feed_actions
WHERE timezone('UTC', time) < TIMESTAMP '$as_of'
  AND CAST(timezone('UTC', time) AS DATE) >= CAST(date_trunc('week', CAST(TIMESTAMP '$as_of' AS DATE) - 8) AS DATE)
GROUP BY 1
