-- Each flagged point's segments: their figure in the point's bucket, and its median over the
-- seven buckets behind the point's median. A segment without rows in a bucket counts as 0 there.
WITH points AS ($sql_alert_backtest),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name, isodow(date), hour(date), minute(date) ORDER BY date) AS place FROM points
),
behind AS (
    SELECT p.name, p.date, p.severity, b.date AS bucket_start
    FROM numbered p JOIN numbered b
      ON p.name = b.name AND isodow(p.date) = isodow(b.date) AND hour(p.date) = hour(b.date) AND minute(p.date) = minute(b.date)
     AND b.place BETWEEN p.place - 6 AND p.place
    WHERE p.severity IS NOT NULL
),
counters AS ($sql_load_bucket_counters),
occurring AS (
    SELECT DISTINCT p.name, p.date, p.severity, c.dimension, c.dimension_value
    FROM behind p JOIN counters c USING (bucket_start)
    WHERE c.dimension <> 'all'
      AND CASE WHEN p.name = 'dau' THEN true WHEN p.name = 'messages count' THEN c.messages > 0 ELSE c.feed_rows > 0 END
),
figures AS (
    SELECT o.*, p.bucket_start,
           CASE o.name
               WHEN 'dau' THEN coalesce(c.users, 0)
               WHEN 'likes count' THEN coalesce(c.likes, 0)
               WHEN 'views count' THEN coalesce(c.views, 0)
               WHEN 'messages count' THEN coalesce(c.messages, 0)
               ELSE CAST(c.likes AS DOUBLE) / nullif(c.views, 0)
           END AS figure
    FROM occurring o
    JOIN behind p ON p.name = o.name AND p.date = o.date
    LEFT JOIN counters c
      ON c.bucket_start = p.bucket_start AND c.dimension = o.dimension AND c.dimension_value IS NOT DISTINCT FROM o.dimension_value
)
SELECT name, date, severity, dimension, dimension_value,
       max(figure) FILTER (bucket_start = date) AS segment_metric,
       median(figure) AS segment_median,
       max(figure) FILTER (bucket_start = date) - median(figure) AS change
FROM figures GROUP BY ALL
