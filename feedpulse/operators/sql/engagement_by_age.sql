-- The six counters of day d summed per age value; null values left out.
WITH uda AS (
$sql_user_day_activity
)
SELECT event_date, age,
       CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received,
       CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received,
       CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM uda
WHERE age IS NOT NULL
GROUP BY event_date, age
