-- Runs of a user's events with pauses of at most $gap_minutes minutes.
WITH events AS (
    SELECT user_id, time, action, 0 AS message FROM feed_actions
    UNION ALL
    SELECT user_id, time, NULL, 1 FROM message_actions
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL $gap_minutes MINUTE, true) AS starts
    FROM events
), numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY time RANGE UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes, sum(message) AS messages
FROM numbered
GROUP BY user_id, session
