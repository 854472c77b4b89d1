"""The stored calendar of active users, one partition per month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import day_start, rows_within
from feedpulse.operators import calendar
from feedpulse.sources import day_tables

USER_CALENDAR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        *[T.StructField(name, T.IntegerType()) for name in calendar.BITS],
        T.StructField("month", T.DateType()),
    ]
)


def load_user_calendar(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    target: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Count the days from ``first_day`` to ``last_day`` (default: all) anew in the table ``target``; returns the table.

    Only these days are read from the logs and only their months are rewritten,
    each in one step, so a run that fails can be repeated.
    """
    start = None if first_day is None else day_start(first_day)
    end = None if last_day is None else day_start(last_day + dt.timedelta(days=1))
    day_tables.create_table(spark, target, USER_CALENDAR, ("month",))
    stored = spark.table(target)
    if first_day is not None:
        stored = stored.where(F.col("month") >= F.lit(first_day.replace(day=1)))
    if last_day is not None:
        stored = stored.where(F.col("month") <= F.lit(last_day.replace(day=1)))
    months = [(r.month,) for r in stored.select("month").distinct().collect()]
    kept = calendar.within_days(stored, first_day, last_day, inside=False)
    counted = calendar.activity_calendar(rows_within(feed, start, end), rows_within(messages, start, end))
    day_tables.replace_partitions(calendar.merged(kept.unionByName(counted)), target, months)
    return spark.table(target)
