"""Quarter-hour metrics and their seasonal outlier detector.

Five metrics are computed per 15-minute bucket: distinct active users of the
app (named ``dau``), likes, views, CTR and messages. A slot is (name, weekday,
hour, minute): a metric's points in one slot form a weekly series. A point is
judged against its slot with two tests:

* interquartile fences: q1 - k*iqr and q3 + k*iqr for an inner and an outer k;
* the relative deviation from the median of the slot's last ``window`` points.

A point is a probable outlier when the deviation test passes and it lies on or
beyond an outer fence, a possible one when it passes and lies on or beyond an
inner fence. The tested point is part of its own statistics.

Quartiles use ``percentile`` (exact, linear interpolation at p*(n-1)); it only
ever buffers one slot's weekly points, never raw events.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.numeric import ratio
from feedpulse.functions.time import (
    SLOT, bucket_of, bucket_start, rows_in_weekly_slot, rows_within, slot_columns,
)

METRIC_NAMES = ("dau", "likes count", "views count", "ctr", "messages count")
SERIES = ["name", *SLOT]


@dataclass(frozen=True)
class Detector:
    """Detector parameters: fence multipliers, median window and deviation threshold."""

    inner: float = 1.5
    outer: float = 3.0
    window: int = 7
    threshold: float = 0.5


DEFAULT = Detector()


def _with_slot(df: DataFrame) -> DataFrame:
    return df.select(*slot_columns("date"), "*")


def _until(log: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    return rows_within(log, end=as_of)


def bucket_active_users(feed: DataFrame, messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    users = _until(feed, as_of).select("user_id", "time").unionByName(_until(messages, as_of).select("user_id", "time"))
    out = (
        users.groupBy(bucket_start("time").alias("date"))
        .agg(F.count_distinct("user_id").cast("double").alias("metric"))
    )
    return _with_slot(out)


def bucket_feed_metrics(feed: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    out = (
        _until(feed, as_of)
        .groupBy(bucket_start("time").alias("date"))
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )
    return _with_slot(out)


def bucket_messages(messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    out = (
        _until(messages, as_of)
        .groupBy(bucket_start("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    return _with_slot(out)


def activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each row of both logs as counters of its (bucket, user_id)."""
    none = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    feed_rows = feed.select(
        bucket_start("time").alias("bucket"),
        "user_id",
        one.alias("feed_rows"),
        F.when(F.col("action") == "like", one).otherwise(none).alias("likes"),
        F.when(F.col("action") == "view", one).otherwise(none).alias("views"),
        none.alias("messages"),
    )
    message_rows = messages.select(
        bucket_start("time").alias("bucket"),
        "user_id",
        none.alias("feed_rows"),
        none.alias("likes"),
        none.alias("views"),
        one.alias("messages"),
    )
    return feed_rows.unionByName(message_rows)


def sum_by_bucket_and_user(counters: DataFrame) -> DataFrame:
    """One row per (bucket, user); also merges sums of separate parts of the logs."""
    return counters.groupBy("bucket", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("feed_rows", "likes", "views", "messages")]
    )


def bucket_user_counters(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per (bucket, user): feed rows, likes, views and messages sent.

    One aggregate over both logs serves all five metrics: distinct users of a
    bucket are its (bucket, user) rows, the counts are sums over them. Each log
    is scanned once and heavy users collapse in the map-side partial aggregate.
    """
    return sum_by_bucket_and_user(activity_rows(feed, messages))


def bucket_counters(pairs: DataFrame) -> DataFrame:
    """Per bucket: distinct users, feed rows, likes, views and messages."""
    return pairs.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("feed_rows").alias("feed_rows"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
        F.sum("messages").alias("messages"),
    )


def counters_long(counters: DataFrame) -> DataFrame:
    """Bucket counters as (name, week_day, hour, minute, date, metric) rows.

    The feed metrics exist only for buckets with feed rows, the message count
    only for buckets with messages; ctr is null without views.
    """
    ctr = F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double"))
    has_feed = F.col("feed_rows") > 0
    def metric(name: str, value: Column, keep: Column) -> Column:
        return F.struct(F.lit(name).alias("name"), value.cast("double").alias("metric"), keep.alias("_keep"))

    metrics = F.array(
        metric("dau", F.col("users"), F.lit(True)),
        metric("likes count", F.col("likes"), has_feed),
        metric("views count", F.col("views"), has_feed),
        metric("ctr", ctr, has_feed),
        metric("messages count", F.col("messages"), F.col("messages") > 0),
    )
    return (
        counters.select(F.col("bucket").alias("date"), F.inline(metrics))
        .where(F.col("_keep"))
        .select("name", *slot_columns("date"), "date", "metric")
    )


def bucket_metrics_all(feed: DataFrame, messages: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    return counters_long(bucket_counters(bucket_user_counters(_until(feed, as_of), _until(messages, as_of))))


def slot_of(as_of: dt.datetime) -> dict[str, int]:
    b = bucket_of(as_of)
    return {"week_day": b.isoweekday(), "hour": b.hour, "minute": b.minute}


def in_slot(slot: dict[str, int]) -> Column:
    cond = F.lit(True)
    for key, value in slot.items():
        cond = cond & (F.col(key) == F.lit(value))
    return cond


def seasonal_series(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The points of as_of's weekday and quarter-hour, one per week and name.

    The slot's weekly times are pushed into the scans, and only one slot's
    events are shuffled.
    """
    bucket = bucket_of(as_of)
    in_slot_times = [rows_in_weekly_slot(log, bucket) for log in (feed, messages)]
    return bucket_metrics_all(*in_slot_times, as_of).where(in_slot(slot_of(as_of)))


def fences(q1: Column, q3: Column, detector: Detector = DEFAULT) -> list[Column]:
    iqr = q3 - q1
    return [
        (q1 - F.lit(detector.inner) * iqr).alias("inner_low"),
        (q3 + F.lit(detector.inner) * iqr).alias("inner_high"),
        (q1 - F.lit(detector.outer) * iqr).alias("outer_low"),
        (q3 + F.lit(detector.outer) * iqr).alias("outer_high"),
    ]


def quartiles(metric: str = "metric") -> Column:
    return F.percentile(F.col(metric), F.array(F.lit(0.25), F.lit(0.75)))


def iqr_fences_of(points: DataFrame, keys: list[str] = SERIES, detector: Detector = DEFAULT) -> DataFrame:
    """q1, q3, iqr and fences per slot over the non-null metrics."""
    return (
        points.where(F.col("metric").isNotNull())
        .groupBy(*keys)
        .agg(quartiles().alias("_q"))
        .select(
            *keys,
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("q3"),
        )
        .select(*keys, "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), *fences(F.col("q1"), F.col("q3"), detector))
    )


def rolling_median(metric: str, order: Window, window: int) -> Column:
    """Median of this point and the ``window - 1`` before it; null unless all are present and non-null."""
    frame = order.rowsBetween(-(window - 1), 0)
    full = F.count(F.col(metric)).over(frame) == F.lit(window)
    return F.when(full, F.percentile(F.col(metric), F.lit(0.5)).over(frame))


def deviation(metric: Column, median: Column) -> Column:
    """metric / median - 1; null for a null or zero median."""
    return F.try_divide(metric, median) - F.lit(1.0)


def median_deviation_of(
    points: DataFrame, keys: list[str] = SERIES, order_by: str = "date", window: int = DEFAULT.window
) -> DataFrame:
    in_slot_order = Window.partitionBy(*keys).orderBy(order_by)
    return points.withColumn("median", rolling_median("metric", in_slot_order, window)).withColumn(
        "med_diff", deviation(F.col("metric"), F.col("median"))
    )


def severity(
    metric: Column,
    median: Column,
    med_diff: Column,
    q1: Column,
    q3: Column,
    detector: Detector = DEFAULT,
) -> Column:
    """'probable', 'possible' or null; every bound is inclusive."""
    t = F.lit(detector.threshold)
    passes = (med_diff <= -t) | (med_diff >= t) | ((median == F.lit(0.0)) & (metric > F.lit(0.0)))
    iqr = q3 - q1
    outer = (metric <= q1 - F.lit(detector.outer) * iqr) | (metric >= q3 + F.lit(detector.outer) * iqr)
    inner = (metric <= q1 - F.lit(detector.inner) * iqr) | (metric >= q3 + F.lit(detector.inner) * iqr)
    return F.when(passes & outer, F.lit("probable")).when(passes & inner, F.lit("possible"))


def iqr_fences(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, detector: Detector = DEFAULT) -> DataFrame:
    return iqr_fences_of(bucket_metrics_all(feed, messages, as_of), SERIES, detector).drop("iqr").select(
        *SERIES, "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), "inner_low", "inner_high", "outer_low", "outer_high"
    )


def median_deviation(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, detector: Detector = DEFAULT) -> DataFrame:
    return median_deviation_of(bucket_metrics_all(feed, messages, as_of), SERIES, "date", detector.window).select(
        *SERIES, "date", "metric", "median", "med_diff"
    )


def judge_current(series: DataFrame, current: dt.datetime, detector: Detector = DEFAULT) -> DataFrame:
    """Judge each name's point at bucket ``current`` against its slot's whole series."""
    whole = Window.partitionBy("name")
    scored = (
        median_deviation_of(series, ["name"], "date", detector.window)
        .withColumn("_q", quartiles().over(whole))
        .withColumn("q1", F.col("_q")[0])
        .withColumn("q3", F.col("_q")[1])
    )
    return scored.where(F.col("date") == F.lit(current)).select(
        "name",
        "date",
        "metric",
        "q1",
        "q3",
        *fences(F.col("q1"), F.col("q3"), detector),
        "median",
        "med_diff",
        severity(F.col("metric"), F.col("median"), F.col("med_diff"), F.col("q1"), F.col("q3"), detector).alias(
            "severity"
        ),
    )


def classify_outliers(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, detector: Detector = DEFAULT) -> DataFrame:
    """The verdict on each metric's point in the bucket holding as_of (partial bucket included).

    Only as_of's slot is aggregated; earlier weeks are never judged again, so a
    full outage cannot re-send last week's alert.
    """
    return judge_current(seasonal_series(feed, messages, as_of), bucket_of(as_of), detector)


def backtest_of(
    points: DataFrame,
    keys: list[str],
    order_by: str,
    value: str = "metric",
    detector: Detector = DEFAULT,
) -> DataFrame:
    """Every point judged with its slot's history up to and including it."""
    in_order = Window.partitionBy(*keys).orderBy(order_by)
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    scored = (
        points.withColumn("_q", F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75))).over(upto))
        .withColumn("q1", F.col("_q")[0])
        .withColumn("q3", F.col("_q")[1])
        .withColumn("median", rolling_median(value, in_order, detector.window))
        .withColumn("med_diff", deviation(F.col(value), F.col("median")))
    )
    return scored.withColumn(
        "severity",
        severity(F.col(value), F.col("median"), F.col("med_diff"), F.col("q1"), F.col("q3"), detector),
    ).drop("_q")


def alert_backtest(feed: DataFrame, messages: DataFrame, detector: Detector = DEFAULT) -> DataFrame:
    points = bucket_metrics_all(feed, messages)
    return backtest_of(points, SERIES, "date", "metric", detector).select(
        "name", "date", "metric", "q1", "q3", "median", "med_diff", "severity"
    )


def parameter_grid(
    inner: tuple[float, ...] = (1.5, 2.0),
    outer: tuple[float, ...] = (3.0, 4.0),
    window: tuple[int, ...] = (5, 7),
    threshold: tuple[float, ...] = (0.3, 0.5),
) -> list[Detector]:
    return [Detector(i, o, w, t) for i, o, w, t in itertools.product(inner, outer, window, threshold)]


def sweep_of(points: DataFrame, keys: list[str], order_by: str, grid: list[Detector], group: list[str]) -> DataFrame:
    """Counts of probable and possible points per parameter set and ``group``.

    Quartiles are shared by all sets and one rolling median is computed per
    window length; each set is then a pair of conditional counts in a single
    aggregate, so the points are scanned once and never replicated per set.
    """
    in_order = Window.partitionBy(*keys).orderBy(order_by)
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    scored = (
        points.withColumn("_q", quartiles().over(upto))
        .withColumn("q1", F.col("_q")[0])
        .withColumn("q3", F.col("_q")[1])
    )
    for w in sorted({d.window for d in grid}):
        scored = scored.withColumn(f"_median_{w}", rolling_median("metric", in_order, w))
    counts = []
    for i, d in enumerate(grid):
        median = F.col(f"_median_{d.window}")
        verdict = severity(F.col("metric"), median, deviation(F.col("metric"), median), F.col("q1"), F.col("q3"), d)
        counts.append(F.count_if(verdict == "probable").alias(f"_p{i}"))
        counts.append(F.count_if(verdict == "possible").alias(f"_s{i}"))
    wide = scored.groupBy(*group).agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(d.inner).cast("double").alias("inner"),
                F.lit(d.outer).cast("double").alias("outer"),
                F.lit(d.window).cast("int").alias("window"),
                F.lit(d.threshold).cast("double").alias("threshold"),
                F.col(f"_p{i}").alias("probable"),
                F.col(f"_s{i}").alias("possible"),
            )
            for i, d in enumerate(grid)
        ]
    )
    return wide.select(*group, F.inline(rows))


def alert_parameter_sweep(feed: DataFrame, messages: DataFrame, grid: list[Detector] | None = None) -> DataFrame:
    grid = grid or parameter_grid()
    out = sweep_of(bucket_metrics_all(feed, messages), SERIES, "date", grid, ["name"])
    return out.select("inner", "outer", "window", "threshold", "name", "probable", "possible")
