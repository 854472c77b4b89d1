-- Weekly feed users who are new, stayed, came back or were lost.
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week FROM feed_actions
), first AS (
    SELECT user_id, min(week) AS first_week FROM active GROUP BY user_id
), present AS (
    SELECT a.week, count(*) FILTER (a.week = f.first_week) AS new_users, count(b.user_id) AS retained_users,
        count(*) FILTER (a.week > f.first_week AND b.user_id IS NULL) AS returned_users
    FROM active a JOIN first f USING (user_id)
    LEFT JOIN active b ON b.user_id = a.user_id AND b.week = a.week - 7
    GROUP BY a.week
), gone AS (
    SELECT b.week + 7 AS week, count(*) AS lost_users
    FROM active b LEFT JOIN active a ON a.user_id = b.user_id AND a.week = b.week + 7
    WHERE a.user_id IS NULL
    GROUP BY b.week
)
SELECT week, new_users, retained_users, returned_users, coalesce(lost_users, 0) AS lost_users
FROM present LEFT JOIN gone USING (week)
