"""A stored table of quarter-hour counters, kept current from deliveries of the logs.

A load recounts only the buckets that new deliveries have rows for, from all
rows that these buckets hold by then. So late rows count, and a load that was
stopped can be repeated without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import DAY, bucket_start
from feedpulse.operators.counters import segment_counters
from feedpulse.plans.event_logs import DELIVERIES, DELIVERY, LOGS
from feedpulse.sources import day_tables, logs

COUNTERS = T.StructType(
    [
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        *[T.StructField(name, T.LongType()) for name in ("feed_rows", "likes", "views", "messages", "users")],
        T.StructField(DAY, T.DateType()),
    ]
)


def _by_day(counters: DataFrame) -> DataFrame:
    return counters.withColumn(DAY, F.to_date("bucket_start"))


def store_counters(spark: SparkSession, feed: DataFrame, messages: DataFrame, table: str) -> DataFrame:
    """Count both whole logs into ``table``, replacing what it holds; returns the table."""
    day_tables.create_table(spark, table, COUNTERS)
    day_tables.replace_days(_by_day(segment_counters(feed, messages)), table, day_tables.stored_days(spark, table))
    return spark.table(table)


def update_counters(spark: SparkSession, database: str) -> DataFrame:
    """Bring ``<database>.bucket_counters`` up to date with the deliveries that its logs have received; returns it."""
    table, record = f"{database}.bucket_counters", f"{database}.counted_deliveries"
    day_tables.create_table(spark, table, COUNTERS)
    day_tables.create_table(spark, record, DELIVERIES, ("table_name", DELIVERY))
    key = ["table_name", DELIVERY]
    received = spark.table(f"{database}.deliveries").join(spark.table(record).select(*key).distinct(), key, "left_anti")
    arrived = received.select(*DELIVERIES.fieldNames()).collect()  # one row per delivery and day
    if not arrived:
        return spark.table(table)

    touched = None
    for name in LOGS:
        new = [r for r in arrived if r.table_name == name]
        rows = spark.table(f"{database}.{name}").where(
            F.col(DAY).isin({r[DAY] for r in new}) & F.col(DELIVERY).isin({r[DELIVERY] for r in new})
        )
        buckets = rows.select(bucket_start("time").alias("bucket_start")).distinct()
        touched = buckets if touched is None else touched.union(buckets).distinct()

    days = {r[DAY] for r in arrived}
    both = [read(spark, f"{logs.CATALOG}{database}").where(F.col(DAY).isin(days)) for read in (logs.feed_actions, logs.message_actions)]
    in_touched = [log.join(touched, bucket_start(log["time"]) == touched["bucket_start"], "left_semi") for log in both]
    kept = spark.table(table).where(F.col(DAY).isin(days)).join(touched, "bucket_start", "left_anti")
    day_tables.replace_days(kept.unionByName(_by_day(segment_counters(*in_touched))), table)
    day_tables.replace_partitions(spark.createDataFrame(arrived, DELIVERIES), record)
    return spark.table(table)
