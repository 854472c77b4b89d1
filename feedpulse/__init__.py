"""feedpulse: product analytics for an app with a news feed and a messenger, on Spark.

The package turns two raw event logs (feed actions and messages) and a store of
15-minute metric points into audience, engagement and anomaly tables:

* ``operators`` hold pure ``DataFrame -> DataFrame`` functions (engagement,
  audience, anomaly detection, metric store, data quality, estimates, reports);
* ``sources`` declare the table schemas, read them strictly and write the
  stored tables (day partitions, outbox, snapshots);
* ``functions`` hold column helpers (UTC days, quarter-hour buckets, slots,
  rounding, message formatting);
* ``plans`` compose operators into the daily and 15-minute jobs, with one
  ``(spark, tables_dir)`` entry point per query;
* ``streaming`` keeps the same tables current with Structured Streaming.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
