-- Active users per day and source, with the parts of the app they used.
SELECT event_date, user_id, source, bool_or(feed) AS used_feed, bool_or(NOT feed) AS used_messages
FROM (
    SELECT CAST(time AS DATE) AS event_date, user_id, source, true AS feed FROM feed_actions
    UNION ALL
    SELECT CAST(time AS DATE), user_id, source, false FROM message_actions
)
GROUP BY ALL
