-- The ten most viewed posts of each day (ties: more likes, then smaller post id).
WITH p AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, post_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers
  FROM feed_actions GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY views DESC, likes DESC, post_id ASC) AS rank FROM p
)
SELECT date, CAST(rank AS INTEGER) AS rank, post_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr, CAST(viewers AS BIGINT) AS viewers
FROM r WHERE rank <= 10
