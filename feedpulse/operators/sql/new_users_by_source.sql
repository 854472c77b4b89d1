-- New users per reg_day and source, for reg_day on or after W0.
WITH fs AS (
$sql_user_first_seen
)
SELECT CAST(isodow(reg_day) AS INTEGER) AS day_of_week,
       CAST(week(reg_day) AS INTEGER) AS iso_week,
       reg_day,
       CAST(count(DISTINCT user_id) AS BIGINT) AS cnt,
       source
FROM fs
WHERE reg_day >= CAST(date_trunc('week', CAST(TIMESTAMP '$as_of' AS DATE) - 8) AS DATE)
GROUP BY reg_day, source
