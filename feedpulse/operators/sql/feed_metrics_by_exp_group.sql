-- Feed DAU, likes, views and CTR per day and A/B group.
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS date FROM feed_actions)
SELECT date, exp_group,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM f
GROUP BY date, exp_group
