-- The feed report message for the latest of the eight days.
WITH d AS ($sql_feed_daily_metrics),
last AS (SELECT * FROM d ORDER BY date DESC LIMIT 1)
SELECT 'feed_report' AS job,
       timezone('UTC', TIMESTAMP '$as_of') AS as_of,
       date AS report_date, dau, views, likes, ctr,
       'Feed report for ' || strftime(date, '%Y-%m-%d')
         || chr(10) || 'DAU: ' || format('{:,}', dau)
         || chr(10) || 'Views: ' || format('{:,}', views)
         || chr(10) || 'Likes: ' || format('{:,}', likes)
         || chr(10) || 'CTR: ' || coalesce(format('{:,.0f}', ctr * 100) || '%', 'n/a') AS text
FROM last
