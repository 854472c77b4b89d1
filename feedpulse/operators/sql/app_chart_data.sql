-- The app report's chart rows: DAU and new users by week and day, and the last 8 days of shares.
WITH dau AS ($sql_daily_active_users),
nu AS ($sql_new_users_by_source),
fs AS ($sql_feature_share),
recent AS (SELECT * FROM fs ORDER BY dt DESC LIMIT 8)
SELECT 'dau' AS panel, CAST(iso_week AS VARCHAR) AS series, date AS day, CAST(dau AS DOUBLE) AS value FROM dau
UNION ALL
SELECT 'new_users_' || source, CAST(iso_week AS VARCHAR), reg_day, CAST(cnt AS DOUBLE) FROM nu WHERE source IN ('organic', 'ads')
UNION ALL
SELECT 'share', 'feed', dt, feed_share FROM recent
UNION ALL
SELECT 'share', 'message', dt, message_share FROM recent
