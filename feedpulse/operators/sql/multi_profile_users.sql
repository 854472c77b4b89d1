-- (date, user) pairs logged with more than one non-null os or source that day.
WITH a AS (
  SELECT user_id, CAST(timezone('UTC', time) AS DATE) AS date, os, source FROM feed_actions
  UNION ALL
  SELECT user_id, CAST(timezone('UTC', time) AS DATE), os, source FROM message_actions
)
SELECT date, user_id, CAST(count(DISTINCT os) AS BIGINT) AS os_values, CAST(count(DISTINCT source) AS BIGINT) AS source_values
FROM a GROUP BY date, user_id
HAVING count(DISTINCT os) > 1 OR count(DISTINCT source) > 1
