-- Daily row, repeat, invalid and missing-profile counts for both logs.
WITH f AS (
  SELECT 'feed_actions' AS table_name, CAST(timezone('UTC', time) AS DATE) AS date,
         count(*) AS rows,
         count_if(action IS NULL OR action NOT IN ('view', 'like')) AS invalid_rows,
         count_if(gender IS NULL OR age IS NULL OR os IS NULL OR source IS NULL) AS null_profile_rows
  FROM feed_actions GROUP BY 1, 2
),
fd AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1
),
m AS (
  SELECT 'message_actions' AS table_name, CAST(timezone('UTC', time) AS DATE) AS date,
         count(*) AS rows,
         count_if(receiver_id IS NULL) AS invalid_rows,
         count_if(gender IS NULL OR age IS NULL OR os IS NULL OR source IS NULL) AS null_profile_rows
  FROM message_actions GROUP BY 1, 2
),
md AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM message_actions) GROUP BY 1
)
SELECT f.table_name, f.date, CAST(f.rows AS BIGINT) AS rows, CAST(f.rows - fd.distinct_rows AS BIGINT) AS repeated_rows,
       CAST(f.invalid_rows AS BIGINT) AS invalid_rows, CAST(f.null_profile_rows AS BIGINT) AS null_profile_rows
FROM f JOIN fd USING (date)
UNION ALL
SELECT m.table_name, m.date, CAST(m.rows AS BIGINT), CAST(m.rows - md.distinct_rows AS BIGINT),
       CAST(m.invalid_rows AS BIGINT), CAST(m.null_profile_rows AS BIGINT)
FROM m JOIN md USING (date)
