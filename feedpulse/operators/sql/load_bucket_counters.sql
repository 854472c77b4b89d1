-- Counters per quarter-hour, in total and for each value of four profile columns.
WITH events AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start, user_id, os, source, country, exp_group, action, true AS feed
    FROM feed_actions
    UNION ALL
    SELECT time_bucket(INTERVAL 15 MINUTE, time), user_id, os, source, country, exp_group, NULL, false FROM message_actions
),
segments AS (
    SELECT *, 'all' AS dimension, CAST(NULL AS VARCHAR) AS dimension_value FROM events
    UNION ALL SELECT *, 'os', os FROM events
    UNION ALL SELECT *, 'source', source FROM events
    UNION ALL SELECT *, 'country', country FROM events
    UNION ALL SELECT *, 'exp_group', CAST(exp_group AS VARCHAR) FROM events
)
SELECT bucket_start, dimension, dimension_value,
       count(*) FILTER (feed) AS feed_rows,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (NOT feed) AS messages,
       count(DISTINCT user_id) AS users
FROM segments GROUP BY ALL
