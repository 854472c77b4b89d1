"""The store of reported 15-minute metric points.

A series is (shard, name); a point is (shard, name, bucket_start). A point can be
reported several times: the report with the greatest ``reported_at`` holds its
current value (ties are identical resends). The detector of
``feedpulse.operators.anomaly`` runs per series over the current values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.time import BUCKET_MINUTES, bucket_of, iso_weekday, may_be_in_weekly_slot
from feedpulse.operators.anomaly import DEFAULT, Detector, backtest_of, fences, iqr_fences_of

POINT = ["shard", "name", "bucket_start"]
SERIES = ["shard", "name"]
SLOT = ["shard", "name", "week_day", "hour", "minute"]


def known_by(points: DataFrame, known_at: dt.datetime | None) -> DataFrame:
    return points if known_at is None else points.where(F.col("reported_at") <= F.lit(known_at))


def merge_latest(parts: DataFrame) -> DataFrame:
    """One row per point from rows that each stand for ``reports`` reports.

    ``max(struct(reported_at, value))`` picks the latest report in the same
    partial aggregate that counts the reports; a null value stays null.
    """
    return (
        parts.groupBy(*POINT)
        .agg(F.max(F.struct("reported_at", "value")).alias("_latest"), F.sum("reports").alias("reports"))
        .select(*POINT, F.col("_latest.value").alias("value"), F.col("_latest.reported_at").alias("reported_at"), "reports")
    )


def latest_values(points: DataFrame, known_at: dt.datetime | None = None) -> DataFrame:
    """One row per point: the value and time of its latest report, and the number of reports."""
    return merge_latest(known_by(points, known_at).withColumn("reports", F.lit(1).cast("bigint")))


def with_slot(points: DataFrame) -> DataFrame:
    return points.withColumns(
        {
            "week_day": iso_weekday("bucket_start"),
            "hour": F.hour("bucket_start"),
            "minute": F.minute("bucket_start"),
        }
    )


def metric_points_fences(points: DataFrame, detector: Detector = DEFAULT) -> DataFrame:
    current = with_slot(latest_values(points)).withColumnRenamed("value", "metric")
    return iqr_fences_of(current, SLOT, detector).select(
        *SLOT, "q1", "q3", "inner_low", "inner_high", "outer_low", "outer_high"
    )


def backtest_points(current: DataFrame, detector: Detector = DEFAULT) -> DataFrame:
    scored = backtest_of(with_slot(current), SLOT, "bucket_start", "value", detector)
    return scored.select(*POINT, "value", "q1", "q3", "median", "med_diff", "severity")


def metric_points_backtest(points: DataFrame, detector: Detector = DEFAULT) -> DataFrame:
    return backtest_points(latest_values(points), detector)


def closed_bucket(as_of: dt.datetime) -> dt.datetime:
    """b: the start of the quarter-hour before the one holding as_of."""
    return bucket_of(as_of) - dt.timedelta(minutes=BUCKET_MINUTES)


def metric_points_alerts(points: DataFrame, as_of: dt.datetime, detector: Detector = DEFAULT) -> DataFrame:
    """Each series' point at the last closed quarter-hour, judged with what was reported by as_of.

    Only the slot of that quarter-hour is read past the latest-value aggregate.
    """
    b = closed_bucket(as_of)
    current = latest_values(points.where(may_be_in_weekly_slot("bucket_start", b)), as_of)
    slot_points = current.where(
        (iso_weekday("bucket_start") == F.lit(b.isoweekday()))
        & (F.hour("bucket_start") == F.lit(b.hour))
        & (F.minute("bucket_start") == F.lit(b.minute))
        & (F.col("bucket_start") <= F.lit(b))
    )
    return backtest_points(slot_points, detector).where(F.col("bucket_start") == F.lit(b))


def metric_points_gaps(points: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Maximal runs of absent quarter-hours strictly inside each series.

    The previous present bucket is found within (series, day) groups, which
    hold at most a day of points however long a series is; the first point of
    a day takes its predecessor from the latest point of the series' previous
    active day, found on a per-day summary.
    """
    width = minutes * 60
    present = points.select(*SERIES, "bucket_start").distinct().withColumn("_day", F.to_date("bucket_start"))
    within_day = Window.partitionBy(*SERIES, "_day").orderBy("bucket_start")
    day_last = present.groupBy(*SERIES, "_day").agg(F.max("bucket_start").alias("_day_last"))
    by_day = Window.partitionBy(*SERIES).orderBy("_day")
    previous_day_last = day_last.select(
        *SERIES, "_day", F.lag("_day_last").over(by_day).alias("_carried")
    )
    step = F.col("bucket_start").cast("long") - F.col("_previous").cast("long")
    return (
        present.withColumn("_previous", F.lag("bucket_start").over(within_day))
        .join(previous_day_last, [*SERIES, "_day"])
        .withColumn("_previous", F.coalesce(F.col("_previous"), F.col("_carried")))
        .where(F.col("_previous").isNotNull() & (step > F.lit(width)))
        .select(
            *SERIES,
            (F.col("_previous") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("gap_start"),
            (F.col("bucket_start") - F.expr(f"INTERVAL {minutes} MINUTES")).alias("gap_end"),
            (step / F.lit(width) - F.lit(1)).cast("bigint").alias("missing"),
        )
    )


def metric_points_restated(points: DataFrame) -> DataFrame:
    """Points whose reports do not all carry the same value (null equals only null)."""
    grouped = points.groupBy(*POINT).agg(
        F.min(F.struct("reported_at", "value")).alias("_first"),
        F.max(F.struct("reported_at", "value")).alias("_last"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("value").isNull()).alias("_nulls"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    mixed_nulls = (F.col("_nulls") > 0) & (F.col("_nulls") < F.col("reports"))
    differ = mixed_nulls | (F.col("_min") != F.col("_max"))
    return grouped.where(differ).select(
        *POINT,
        F.col("_first.value").alias("first_value"),
        F.col("_last.value").alias("latest_value"),
        "reports",
        F.col("_first.reported_at").alias("first_reported"),
        F.col("_last.reported_at").alias("last_reported"),
    )


__all__ = [
    "latest_values",
    "metric_points_fences",
    "metric_points_backtest",
    "metric_points_alerts",
    "metric_points_gaps",
    "metric_points_restated",
    "fences",
]
