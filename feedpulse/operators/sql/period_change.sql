-- Latest value, previous value and change for MAU, WAU, app DAU and new users by source.
WITH series AS (
  SELECT 'mau' AS metric, month AS period, mau AS value FROM ($sql_monthly_active_users)
  UNION ALL
  SELECT 'wau', week, wau FROM ($sql_weekly_active_users)
  UNION ALL
  SELECT 'dau', date, dau FROM ($sql_daily_active_users)
  UNION ALL
  SELECT 'new_users_' || source, reg_day, cnt FROM ($sql_new_users_by_source) WHERE source IN ('ads', 'organic')
),
ordered AS (
  SELECT metric, period, value,
         lag(value) OVER (PARTITION BY metric ORDER BY period) AS previous,
         row_number() OVER (PARTITION BY metric ORDER BY period DESC) AS rn
  FROM series
)
SELECT metric, period,
       CAST(value AS BIGINT) AS latest,
       CAST(previous AS BIGINT) AS previous,
       CAST(value AS DOUBLE) / nullif(previous, 0) - 1 AS change
FROM ordered
WHERE rn = 1
