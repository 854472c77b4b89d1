"""The stored table of active users per day and source, one partition per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.functions.time import day_start, rows_within
from feedpulse.operators import journeys
from feedpulse.sources import day_tables

USER_DAYS = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("used_feed", T.BooleanType()),
        T.StructField("used_messages", T.BooleanType()),
    ]
)


def load_user_days(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    target: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Replace the days from ``first_day`` to ``last_day`` (default: all) in the table ``target``; returns the whole table.

    A run that fails leaves the stored days as they were.
    """
    start = None if first_day is None else day_start(first_day)
    end = None if last_day is None else day_start(last_day + dt.timedelta(days=1))
    day_tables.create_table(spark, target, USER_DAYS)
    replaced = [
        day for day in day_tables.stored_days(spark, target)
        if (first_day is None or day >= first_day) and (last_day is None or day <= last_day)
    ]
    active = journeys.user_days(rows_within(feed, start, end), rows_within(messages, start, end))
    day_tables.replace_days(active, target, replaced)
    return spark.table(target).select(*USER_DAYS.fieldNames())
