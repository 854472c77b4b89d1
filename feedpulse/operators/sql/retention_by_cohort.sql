-- Share of each (first-seen week, source) cohort active 1, 7, 14 and 28 days after its first-seen day.
WITH a AS (
  SELECT user_id, source, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
  UNION ALL
  SELECT user_id, source, CAST(timezone('UTC', time) AS DATE) FROM message_actions
),
first AS (SELECT user_id, source, min(day) AS reg_day FROM a GROUP BY user_id, source),
active AS (SELECT DISTINCT user_id, day FROM a),
last AS (SELECT max(day) AS last_day FROM a),
n AS (SELECT * FROM (VALUES (1), (7), (14), (28)) v(days_after)),
t AS (
  SELECT f.user_id, f.source, CAST(date_trunc('week', f.reg_day) AS DATE) AS cohort_week, n.days_after,
         CAST(f.reg_day + n.days_after AS DATE) AS day
  FROM first f, n, last
  WHERE f.reg_day + n.days_after <= last.last_day
)
SELECT t.cohort_week, t.source, CAST(t.days_after AS INTEGER) AS days_after,
       CAST(count(*) AS BIGINT) AS cohort_users,
       CAST(count(active.user_id) AS BIGINT) AS retained_users,
       CAST(count(active.user_id) AS DOUBLE) / count(*) AS retention
FROM t LEFT JOIN active ON active.user_id = t.user_id AND active.day = t.day
GROUP BY t.cohort_week, t.source, t.days_after
