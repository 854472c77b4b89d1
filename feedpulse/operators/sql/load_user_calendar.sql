-- Active days of each month as bits, per user and source: bit d - 1 for day d.
SELECT CAST(date_trunc('month', time) AS DATE) AS month, user_id, source,
       bit_or(CASE WHEN feed THEN 1 << (day(time) - 1) ELSE 0 END) AS feed_days,
       bit_or(CASE WHEN feed THEN 0 ELSE 1 << (day(time) - 1) END) AS message_days
FROM (
    SELECT time, user_id, source, true AS feed FROM feed_actions
    UNION ALL
    SELECT time, user_id, source, false FROM message_actions
)
GROUP BY ALL
