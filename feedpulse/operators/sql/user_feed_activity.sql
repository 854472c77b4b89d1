-- Likes and views per user and profile on day d = date(as_of) - 1.
WITH f AS (
  SELECT *, timezone('UTC', time) AS t FROM feed_actions
)
SELECT CAST(t AS DATE) AS event_date,
       user_id,
       CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender,
       age,
       os,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM f
WHERE CAST(t AS DATE) = CAST(TIMESTAMP '$as_of' AS DATE) - 1
  AND t < TIMESTAMP '$as_of'
GROUP BY ALL
