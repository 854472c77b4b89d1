-- Per day of the engagement table: double loads, null values and the spread of totals between dimensions.
WITH per_day AS (
  SELECT event_date, count(*) AS rows, count_if(dimension_value IS NULL) AS null_values,
         count(DISTINCT dimension) AS dimensions
  FROM engagement_daily GROUP BY 1
),
dist AS (SELECT event_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM engagement_daily) GROUP BY 1),
dims AS (
  SELECT event_date, dimension, sum(views) AS views, sum(messages_sent) AS messages_sent
  FROM engagement_daily GROUP BY 1, 2
),
spread AS (
  SELECT event_date, max(views) - min(views) AS views_spread, max(messages_sent) - min(messages_sent) AS messages_sent_spread
  FROM dims GROUP BY 1
)
SELECT p.event_date, CAST(p.rows AS BIGINT) AS rows, CAST(p.rows - d.distinct_rows AS BIGINT) AS repeated_rows,
       CAST(p.null_values AS BIGINT) AS null_values, CAST(p.dimensions AS BIGINT) AS dimensions,
       CAST(s.views_spread AS BIGINT) AS views_spread, CAST(s.messages_sent_spread AS BIGINT) AS messages_sent_spread
FROM per_day p JOIN dist d USING (event_date) JOIN spread s USING (event_date)
