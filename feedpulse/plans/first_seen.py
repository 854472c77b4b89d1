"""A first-seen table of (user_id, source) kept current one day at a time.

Merging is a minimum per pair, so merging a day twice, or days out of order,
gives the same table. Each merge writes a new snapshot of the table; a merge
stopped part way leaves the previous snapshot in place, and running it again
resumes from there.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import DAY, day_start
from feedpulse.operators.audience import app_activity
from feedpulse.sources import tables

FIRST_SEEN = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("reg_day", T.DateType()),
    ]
)


def day_runs(days: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Distinct days as runs of consecutive days, (first, last) each."""
    runs: list[tuple[dt.date, dt.date]] = []
    for day in sorted(set(days)):
        if runs and day == runs[-1][1] + dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs


def pairs_of_days(feed: DataFrame, messages: DataFrame, days: list[dt.date]) -> DataFrame:
    """(user_id, source, reg_day) for every pair active on one of ``days``.

    Consecutive days form one time range, so a month of days reaches the scan
    as a single pushed-down range.
    """

    def in_runs(column: str, start: Callable) -> Column:
        ranges = [(F.col(column) >= start(a)) & (F.col(column) < start(b + dt.timedelta(days=1))) for a, b in day_runs(days)]
        return functools.reduce(operator.or_, ranges, F.lit(False))

    def of_days(log: DataFrame) -> DataFrame:
        rows = log.where(in_runs("time", day_start))
        return rows.where(in_runs(DAY, F.lit)) if DAY in log.columns else rows

    return (
        app_activity(of_days(feed), of_days(messages))
        .groupBy("user_id", "source")
        .agg(F.to_date(F.min("time")).alias("reg_day"))
    )


def merge_first_seen(current: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Add unknown pairs and lower reg_day for pairs first seen later."""
    return current.unionByName(new_pairs).groupBy("user_id", "source").agg(F.min("reg_day").alias("reg_day"))


def merge_days(
    spark: SparkSession,
    table: str,
    feed: DataFrame,
    messages: DataFrame,
    days: list[dt.date],
    days_per_merge: int = 1,
) -> DataFrame:
    """Merge ``days`` into the stored table, ``days_per_merge`` days per snapshot."""
    ordered = list(dict.fromkeys(days))
    for i in range(0, len(ordered), days_per_merge):
        batch = ordered[i : i + days_per_merge]
        current = tables.latest_snapshot(spark, table, FIRST_SEEN)
        merged = merge_first_seen(current, pairs_of_days(feed, messages, batch))
        tables.write_snapshot(spark, merged, table)
    return tables.latest_snapshot(spark, table, FIRST_SEEN)
