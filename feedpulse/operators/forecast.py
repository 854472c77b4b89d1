"""Forecast every metric series for the coming week, and measure how good the forecasts are.

A quarter-hour's forecast is the median of its last weekly values, so single
incidents do not repeat, smoothed over its neighbours in the week and scaled by
how the latest week compared with those medians.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.time import BUCKET_MINUTES
from feedpulse.operators.metric_store import SERIES, latest_values

WEEK = dt.timedelta(days=7)
BUCKETS = int(WEEK / dt.timedelta(minutes=BUCKET_MINUTES))
#: How many past weeks a forecast takes into account.
WEEKS = 12
#: How many quarter-hours on either side of one share in its level.
NEIGHBOURS = 1


def default_as_of(points: DataFrame) -> dt.datetime | None:
    """A week before the end of the store's last quarter-hour, as a UTC instant."""
    last = points.agg(F.unix_seconds(F.max("bucket_start")).alias("last")).first()["last"]
    if last is None:
        return None
    return dt.datetime.fromtimestamp(last, dt.timezone.utc) + dt.timedelta(minutes=BUCKET_MINUTES) - WEEK


def forecast_week(points: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``forecast`` for every quarter-hour of the week from ``as_of``, from the reports known by then.

    Every series with a value has all 672. Forecasts are never negative, and at
    most 1 for a ratio.
    """
    seconds = F.unix_seconds("bucket_start") - int(as_of.timestamp())
    place = F.pmod(F.floor(seconds / (60 * BUCKET_MINUTES)), F.lit(BUCKETS)).cast("int")
    known = (
        latest_values(points.where(F.col("bucket_start") < F.lit(as_of)), as_of)
        .where(F.col("value").isNotNull())
        .select(*SERIES, place.alias("place"), (-F.floor(seconds / int(WEEK.total_seconds()))).alias("weeks_ago"), "value")
    )
    usual = known.where(F.col("weeks_ago") <= WEEKS).groupBy(*SERIES, "place").agg(
        F.median("value").alias("usual"), F.max(F.when(F.col("weeks_ago") == 1, F.col("value"))).alias("latest")
    )
    # A series without recent values still has its overall level.
    levels = known.groupBy(*SERIES).agg(F.median("value").alias("level")).join(
        usual.groupBy(*SERIES).agg(F.median(F.try_divide("latest", "usual")).alias("growth")), SERIES, "left"
    )
    week = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))).alias("place"))
    near = Window.partitionBy(*SERIES).orderBy("place").rangeBetween(-NEIGHBOURS, NEIGHBOURS)
    smooth = F.coalesce(F.avg("usual").over(near), F.col("level"))
    value = F.greatest(smooth * F.least(F.greatest(F.coalesce("growth", F.lit(1.0)), F.lit(0.5)), F.lit(2.0)), F.lit(0.0))
    return week.join(usual.select(*SERIES, "place", "usual"), [*SERIES, "place"], "left").select(
        *SERIES,
        F.timestamp_seconds(F.lit(int(as_of.timestamp())) + F.col("place") * 60 * BUCKET_MINUTES).alias("bucket_start"),
        F.when(F.col("name") == "ctr", F.least(value, F.lit(1.0))).otherwise(value).alias("forecast"),
    )


def forecast_errors(points: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per metric, the mean absolute error of ``forecasts`` and that of repeating the value of a week earlier.

    Both leave out quarter-hours whose value, or the one a week earlier, is missing.
    """
    actual = latest_values(points).where(F.col("value").isNotNull()).select(*SERIES, "bucket_start", "value")
    before = actual.select(*SERIES, (F.col("bucket_start") + F.expr("INTERVAL 7 DAYS")).alias("bucket_start"), F.col("value").alias("repeated"))
    key = [*SERIES, "bucket_start"]
    return (
        forecasts.join(actual, key).join(before, key).groupBy("name")
        .agg(
            F.avg(F.abs(F.col("forecast") - F.col("value"))).alias("error"),
            F.avg(F.abs(F.col("repeated") - F.col("value"))).alias("repeating_error"),
        )
    )
