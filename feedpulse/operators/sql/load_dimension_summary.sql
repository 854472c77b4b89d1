-- The engagement table after replacing day d with that day's summary.
SELECT * FROM engagement_daily
WHERE event_date <> CAST(TIMESTAMP '$as_of' AS DATE) - 1
UNION ALL
SELECT * FROM (
$sql_dimension_summary
)
