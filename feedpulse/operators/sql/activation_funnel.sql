-- New users per week and source who view, like and message within seven days.
WITH events AS (
    SELECT user_id, source, CAST(time AS DATE) AS day, action FROM feed_actions
    UNION ALL
    SELECT user_id, source, CAST(time AS DATE), 'sent a message' FROM message_actions
), fresh AS (
    SELECT user_id, source, min(day) AS reg_day FROM events GROUP BY user_id, source
    HAVING min(day) <= (SELECT max(day) FROM events) - 6
), flags AS (
    SELECT f.reg_day, f.source,
        EXISTS (FROM events e WHERE e.user_id = f.user_id AND e.day BETWEEN f.reg_day AND f.reg_day + 6 AND e.action = 'view') AS viewed,
        EXISTS (FROM events e WHERE e.user_id = f.user_id AND e.day BETWEEN f.reg_day AND f.reg_day + 6 AND e.action = 'like') AS liked,
        EXISTS (FROM message_actions m WHERE m.user_id = f.user_id AND CAST(m.time AS DATE) BETWEEN f.reg_day AND f.reg_day + 6) AS messaged
    FROM fresh f
)
SELECT CAST(date_trunc('week', reg_day) AS DATE) AS week, source, count(*) AS users,
    count(*) FILTER (viewed) AS viewed, count(*) FILTER (liked) AS liked, count(*) FILTER (messaged) AS messaged,
    count(*) FILTER (viewed AND liked AND messaged) AS activated
FROM flags
GROUP BY ALL
