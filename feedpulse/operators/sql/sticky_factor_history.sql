-- For each report day r, the latest row of sticky_factor for as_of = r at run_minutes after midnight.
WITH f AS (SELECT user_id, timezone('UTC', time) AS t FROM feed_actions),
bounds AS (SELECT min(CAST(t AS DATE)) AS a, max(CAST(t AS DATE)) AS b FROM f),
days AS (
  SELECT CAST(r AS DATE) AS r FROM bounds, range(a + 1, b + 2, INTERVAL 1 DAY) AS g(r)
),
w AS (
  SELECT d.r, f.user_id, CAST(f.t AS DATE) AS date
  FROM days d JOIN f
    ON f.t >= CAST(d.r AS TIMESTAMP) + $run_minutes * INTERVAL 1 MINUTE - INTERVAL 30 DAY
   AND f.t < CAST(d.r AS TIMESTAMP)
),
per_day AS (SELECT r, date, count(DISTINCT user_id) AS dau FROM w GROUP BY r, date),
totals AS (SELECT r, count(DISTINCT user_id) AS window_users FROM w GROUP BY r),
latest AS (SELECT r, max(date) AS date FROM per_day GROUP BY r)
SELECT l.r AS report_date, l.date,
       CAST(p.dau AS BIGINT) AS dau,
       CAST(t.window_users AS BIGINT) AS window_users,
       ((p.dau * 100) // t.window_users + CASE WHEN 2 * ((p.dau * 100) % t.window_users) > t.window_users OR (2 * ((p.dau * 100) % t.window_users) = t.window_users AND ((p.dau * 100) // t.window_users) % 2 = 1) THEN 1 ELSE 0 END) / 100.0 AS sticky_factor
FROM latest l
JOIN per_day p ON p.r = l.r AND p.date = l.date
JOIN totals t ON t.r = l.r
