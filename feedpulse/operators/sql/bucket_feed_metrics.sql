-- Likes, views and CTR per UTC quarter-hour of the feed.
WITH b AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS b,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE timezone('UTC', time) < TIMESTAMP '$as_of' GROUP BY 1
)
SELECT CAST(isodow(b) AS INTEGER) AS week_day, CAST(hour(b) AS INTEGER) AS hour, CAST(minute(b) AS INTEGER) AS minute,
       timezone('UTC', b) AS date, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr
FROM b
