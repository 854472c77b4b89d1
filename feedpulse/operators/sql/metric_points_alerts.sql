-- Each series' point at the last closed quarter-hour before as_of, judged with reports known by then.
SELECT * FROM ($sql_metric_points_backtest)
WHERE bucket_start = timezone('UTC', time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '$as_of') - INTERVAL 15 MINUTE)
