"""Quarter-hour counters of both logs, in total and by segment, and what moved a flagged metric.

The five alert metrics of any bucket, and of any segment within it, follow from
these counters, so a stored table of them replaces the logs' history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.partitions import by_key
from feedpulse.functions.time import DAY, bucket_of, bucket_start, iso_weekday, rows_within
from feedpulse.operators import anomaly

ALL = "all"
SEGMENTS = ("os", "source", "country", "exp_group")
COUNTS = ("feed_rows", "likes", "views", "messages")
#: Groups of users that one bucket's rows are dealt out by, and so the most sums of one segment that are shuffled.
USER_GROUPS = 8


def segment_counters(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per bucket, dimension and value: feed rows, likes, views, messages and distinct users.

    Dimension ``all``, with a null value, takes every row. Rows are first summed
    per user and profile, so that a heavy account is a few rows when it is
    counted under each dimension. A bucket's rows are dealt out by groups of
    users, so a user's are in one task by then, and each dimension's values are
    shuffled again as one sum per group, however many rows and tasks there are.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    action = lambda kind: F.when(F.col("action") == kind, one).otherwise(none)
    own = [bucket_start("time").alias("bucket_start"), "user_id", *SEGMENTS]
    rows = feed.select(
        *own, one.alias("feed_rows"), action("like").alias("likes"), action("view").alias("views"), none.alias("messages")
    ).unionByName(
        messages.select(*own, none.alias("feed_rows"), none.alias("likes"), none.alias("views"), one.alias("messages"))
    )
    values = [(ALL, F.lit(None))] + [(name, F.col(name)) for name in SEGMENTS]
    rows = rows.withColumn("user_id_group", F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS)))
    dealt = ["bucket_start", "user_id_group"]
    rows = by_key(rows, *dealt, weight=len(values))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    profiles = rows.groupBy(*dealt, "user_id", *SEGMENTS).agg(*sums)
    segments = F.array(
        *[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("dimension_value")) for name, value in values]
    )
    return (
        profiles.select(*dealt, "user_id", *COUNTS, F.inline(segments))
        .groupBy(*dealt, "user_id", "dimension", "dimension_value").agg(*sums)
        .groupBy("bucket_start", "dimension", "dimension_value").agg(*sums, F.count("user_id").alias("users"))
    )


def totals(counters: DataFrame) -> DataFrame:
    """The counters of whole buckets, as the alert metrics take them."""
    return counters.where(F.col("dimension") == ALL).select(F.col("bucket_start").alias("bucket"), "users", *COUNTS)


def series_from_counters(counters: DataFrame, feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``anomaly.seasonal_series``, with earlier buckets from stored counters and only as_of's from the logs."""
    bucket = bucket_of(as_of)
    same_weekday = (iso_weekday(DAY) == bucket.isoweekday()) & (F.col(DAY) <= F.lit(bucket.date()))
    past = totals(counters.where(same_weekday & (F.col("bucket_start") < F.lit(bucket))))
    current = anomaly.bucket_counters(
        anomaly.bucket_user_counters(rows_within(feed, bucket, as_of), rows_within(messages, bucket, as_of))
    )
    return anomaly.counters_long(past.unionByName(current)).where(anomaly.in_slot(anomaly.slot_of(as_of)))


def classify_outliers(
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.datetime,
    counters: DataFrame | None = None,
    detector: anomaly.Detector = anomaly.DEFAULT,
) -> DataFrame:
    """The verdict on each metric's point in as_of's bucket; with stored ``counters``, only that bucket is read from the logs.

    The counters must reach the same quarter-hour of the week before.
    """
    if counters is None:
        return anomaly.classify_outliers(feed, messages, as_of, detector)
    return anomaly.judge_current(series_from_counters(counters, feed, messages, as_of), bucket_of(as_of), detector)


def _segment_metrics() -> Column:
    """Each alert metric's name, figure and figure of a bucket without rows, for segments with rows of its log."""
    count = lambda name, column, kept: F.when(
        kept, F.struct(F.lit(name).alias("name"), column.cast("double").alias("figure"), F.lit(0.0).alias("absent"))
    )
    in_feed = F.col("feed_rows") > 0
    ctr = F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double"))
    return F.array_compact(
        F.array(
            count("dau", F.col("users"), F.lit(True)),
            count("likes count", F.col("likes"), in_feed),
            count("views count", F.col("views"), in_feed),
            F.when(in_feed, F.struct(F.lit("ctr").alias("name"), ctr.alias("figure"), F.lit(None).cast("double").alias("absent"))),
            count("messages count", F.col("messages"), F.col("messages") > 0),
        )
    )


def _median(values: Column) -> Column:
    """The median of an array's values other than null."""
    known = F.array_sort(F.array_compact(values))
    last = F.size(known) - 1
    middle = F.get(known, F.floor(last / 2).cast("int")) + F.get(known, F.ceil(last / 2).cast("int"))
    return F.when(last >= 0, middle / 2)


def alert_breakdown(counters: DataFrame, detector: anomaly.Detector = anomaly.DEFAULT) -> DataFrame:
    """For every flagged point, each segment's figure against its median over the buckets behind the point's median.

    Only the flagged points' buckets are looked up among the segments.
    """
    points = anomaly.counters_long(totals(counters))
    last = Window.partitionBy(*anomaly.SERIES).orderBy("date").rowsBetween(1 - detector.window, 0)
    flagged = (
        anomaly.backtest_of(points.withColumn("buckets", F.collect_list("date").over(last)), anomaly.SERIES, "date", "metric", detector)
        .where(F.col("severity").isNotNull())
        .select("name", "date", "severity", F.explode("buckets").alias("bucket_start"))
    )
    segments = counters.where(F.col("dimension") != ALL).select(
        "bucket_start", "dimension", "dimension_value", F.inline(_segment_metrics())
    )
    own = F.max(F.when(F.col("bucket_start") == F.col("date"), F.struct("figure")))
    return (
        flagged.join(segments, ["name", "bucket_start"])
        .groupBy("name", "date", "severity", "dimension", "dimension_value", "absent")
        .agg(own.alias("own"), F.collect_list(F.struct("figure")).alias("found"))
        .select(
            "name", "date", "severity", "dimension", "dimension_value",
            F.when(F.col("own").isNull(), F.col("absent")).otherwise(F.col("own.figure")).alias("segment_metric"),
            _median(
                F.concat(F.col("found.figure"), F.array_repeat("absent", F.lit(detector.window) - F.size("found")))
            ).alias("segment_median"),
        )
        .withColumn("change", F.col("segment_metric") - F.col("segment_median"))
    )
