-- Day d's engagement by os, gender and age stacked as (dimension, dimension_value) rows.
WITH uda AS (
$sql_user_day_activity
),
stacked AS (
  SELECT event_date, 'os' AS dimension, os AS dimension_value, * EXCLUDE (event_date) FROM uda WHERE os IS NOT NULL
  UNION ALL
  SELECT event_date, 'gender', gender, * EXCLUDE (event_date) FROM uda
  UNION ALL
  SELECT event_date, 'age', CAST(age AS VARCHAR), * EXCLUDE (event_date) FROM uda WHERE age IS NOT NULL
)
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM stacked
GROUP BY event_date, dimension, dimension_value
