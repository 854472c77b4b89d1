-- Feed DAU, likes, views and CTR for each day of [D-8, D-1].
WITH f AS (SELECT *, timezone('UTC', time) AS t FROM feed_actions)
SELECT CAST(t AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f
WHERE CAST(t AS DATE) BETWEEN CAST(TIMESTAMP '$as_of' AS DATE) - 8 AND CAST(TIMESTAMP '$as_of' AS DATE) - 1
  AND t < TIMESTAMP '$as_of'
GROUP BY 1
