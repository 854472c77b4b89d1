-- Messages sent per UTC quarter-hour.
WITH b AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS b, count(*) AS n
  FROM message_actions WHERE timezone('UTC', time) < TIMESTAMP '$as_of' GROUP BY 1
)
SELECT CAST(isodow(b) AS INTEGER) AS week_day, CAST(hour(b) AS INTEGER) AS hour, CAST(minute(b) AS INTEGER) AS minute,
       timezone('UTC', b) AS date, CAST(n AS BIGINT) AS messages
FROM b
