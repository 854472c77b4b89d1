-- One alert message per flagged metric of as_of's bucket.
SELECT 'alerts' AS job, timezone('UTC', TIMESTAMP '$as_of') AS as_of, name, severity, metric, median, med_diff,
       'Metric ' || name || ': ' || severity || ' outlier at ' || strftime(timezone('UTC', date), '%Y-%m-%d %H:%M')
         || ' UTC.' || chr(10) || 'Current value: ' || coalesce(format('{:,.2f}', metric), 'n/a')
         || chr(10) || 'Median: ' || coalesce(format('{:,.2f}', median), 'n/a')
         || chr(10) || 'Deviation: ' || coalesce(format('{:,.2f}', med_diff * 100) || '%', 'n/a')
         || chr(10) || 'Dashboard: ' || '$link' AS text
FROM ($sql_classify_outliers)
WHERE severity IS NOT NULL
