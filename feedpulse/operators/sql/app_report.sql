-- The app report message: changes of MAU, WAU, DAU and new users, latest stickiness and shares.
WITH dau AS ($sql_daily_active_users),
pc AS ($sql_period_change),
sf AS ($sql_sticky_factor),
fs AS ($sql_feature_share),
top AS (SELECT max(date) AS report_date FROM dau),
m AS (
  SELECT metric, latest, previous, change,
         coalesce(format('{:,}', latest), 'n/a') AS latest_text,
         coalesce(format('{:,}', previous), 'n/a') AS previous_text,
         coalesce(CASE WHEN change > 0 THEN '+' ELSE '' END || format('{:,.0f}', change * 100) || '%', 'n/a') AS change_text
  FROM pc
),
line AS (
  SELECT label, metric FROM (VALUES
    (1, 'MAU', 'mau'), (2, 'WAU', 'wau'), (3, 'DAU', 'dau'),
    (4, 'New users (ads)', 'new_users_ads'), (5, 'New users (organic)', 'new_users_organic')) v(pos, label, metric)
),
lines AS (
  SELECT string_agg(chr(10) || l.label || ': ' || coalesce(m.latest_text, 'n/a') || ' (previous '
                    || coalesce(m.previous_text, 'n/a') || ', change ' || coalesce(m.change_text, 'n/a') || ')', '' ORDER BY v.pos) AS body
  FROM (VALUES (1, 'mau'), (2, 'wau'), (3, 'dau'), (4, 'new_users_ads'), (5, 'new_users_organic')) v(pos, metric)
  JOIN line l ON l.metric = v.metric
  LEFT JOIN m ON m.metric = v.metric
),
sticky AS (SELECT sticky_factor FROM sf ORDER BY date DESC LIMIT 1),
share AS (SELECT feed_share, message_share FROM fs ORDER BY dt DESC LIMIT 1)
SELECT 'app_report' AS job,
       timezone('UTC', TIMESTAMP '$as_of') AS as_of,
       top.report_date,
       (SELECT change FROM pc WHERE metric = 'mau') AS mau_change,
       (SELECT change FROM pc WHERE metric = 'wau') AS wau_change,
       (SELECT change FROM pc WHERE metric = 'dau') AS dau_change,
       (SELECT change FROM pc WHERE metric = 'new_users_ads') AS new_ads_change,
       (SELECT change FROM pc WHERE metric = 'new_users_organic') AS new_organic_change,
       (SELECT sticky_factor FROM sticky) AS sticky_factor,
       (SELECT feed_share FROM share) AS feed_share,
       (SELECT message_share FROM share) AS message_share,
       'App report for ' || strftime(top.report_date, '%Y-%m-%d') || (SELECT body FROM lines)
         || chr(10) || 'Stickiness: ' || coalesce(format('{:,.0f}', (SELECT sticky_factor FROM sticky) * 100) || '%', 'n/a')
         || chr(10) || 'Feed share: ' || coalesce(format('{:,.0f}', (SELECT feed_share FROM share) * 100) || '%', 'n/a')
         || chr(10) || 'Messenger share: ' || coalesce(format('{:,.0f}', (SELECT message_share FROM share) * 100) || '%', 'n/a') AS text
FROM top
WHERE top.report_date IS NOT NULL
