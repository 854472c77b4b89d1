"""Who was active when, as one row per user, source and month with a bit per day.

Reports count users over days, weeks, months and trailing windows. All of these
follow from the bits, so a stored calendar stands in for the logs of past days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import day_start, rows_within
from feedpulse.operators import audience

KEY = ["month", "user_id", "source"]
#: Bit d - 1 is set when the user was active on day d of the month.
BITS = ["feed_days", "message_days"]


def merged(calendar: DataFrame) -> DataFrame:
    """One row per month, user and source, from calendars of different days."""
    return calendar.groupBy(*KEY).agg(*[F.bit_or(c).alias(c) for c in BITS])


def activity_calendar(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The calendar of both logs; for messages, of their senders."""
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("time") - 1)
    rows = audience.app_activity(feed, messages).select(
        F.trunc(F.to_date("time"), "month").alias("month"), "user_id", "source",
        (bit * F.col("in_feed")).alias("feed_days"), (bit * F.col("in_messages")).alias("message_days"),
    )
    return merged(rows)


def _bits(first: Column, last: Column) -> Column:
    """The bits of days ``first`` to ``last`` of a month."""
    upto = lambda day: F.call_function("shiftleft", F.lit(1).cast("bigint"), day) - 1
    return (upto(last) - upto(first - 1)).cast("int")


def within_days(calendar: DataFrame, first_day: dt.date | None, last_day: dt.date | None, inside: bool = True) -> DataFrame:
    """The calendar with only the days from ``first_day`` to ``last_day``, or only those outside; either may be missing."""
    first, last = F.lit(1), F.lit(31)
    touched = F.lit(True)
    if first_day is not None:
        first = F.when(F.col("month") == first_day.replace(day=1), first_day.day).otherwise(first)
        touched = touched & (F.col("month") >= F.lit(first_day.replace(day=1)))
    if last_day is not None:
        last = F.when(F.col("month") == last_day.replace(day=1), last_day.day).otherwise(last)
        touched = touched & (F.col("month") <= F.lit(last_day.replace(day=1)))
    days = _bits(first, last)
    if inside:
        kept = calendar.where(touched).select(*KEY, *[F.col(c).bitwiseAND(days).alias(c) for c in BITS])
    else:
        outside = F.when(touched, F.bitwise_not(days)).otherwise(-1)
        kept = calendar.select(*KEY, *[F.col(c).bitwiseAND(outside).alias(c) for c in BITS])
    return kept.where((F.col("feed_days") != 0) | (F.col("message_days") != 0))


def calendar_until(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, stored: DataFrame | None = None) -> DataFrame:
    """The calendar of all activity before ``as_of``; with a ``stored`` one, only as_of's day is read from the logs."""
    if stored is None:
        return activity_calendar(rows_within(feed, end=as_of), rows_within(messages, end=as_of))
    today = day_start(as_of.date())
    past = within_days(stored.select(*KEY, *BITS), None, as_of.date() - dt.timedelta(days=1))
    return past.unionByName(activity_calendar(rows_within(feed, today, as_of), rows_within(messages, today, as_of)))


def monthly_users(calendar: DataFrame) -> DataFrame:
    """Distinct feed users per month."""
    return calendar.where("feed_days <> 0").groupBy("month").agg(F.count_distinct("user_id").alias("mau"))


def first_seen(calendar: DataFrame) -> DataFrame:
    """The first active day of each user under each source."""
    days = F.col("feed_days").bitwiseOR(F.col("message_days"))
    before_first = F.bit_count(days.bitwiseAND(-days) - 1).cast("int")
    return calendar.groupBy("user_id", "source").agg(F.min(F.date_add("month", before_first)).alias("reg_day"))


def active_days(calendar: DataFrame, first_day: dt.date) -> DataFrame:
    """``user_id``, ``source``, ``date``, ``in_feed`` and ``in_messages`` of every active day since ``first_day``."""
    days = within_days(calendar, first_day, None).select("*", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("bit"))
    return days.select(
        "user_id", "source", F.date_add("month", F.col("bit")).alias("date"),
        F.getbit("feed_days", F.col("bit")).cast("int").alias("in_feed"),
        F.getbit("message_days", F.col("bit")).cast("int").alias("in_messages"),
    ).where("in_feed + in_messages > 0")


def sticky_factor(calendar: DataFrame, feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``audience.sticky_factor``, with only the window's first day, which counts in part, read from the log."""
    start = as_of - audience.STICKY_WINDOW
    next_day = start.date() + dt.timedelta(days=1)
    whole_days = active_days(within_days(calendar, None, as_of.date() - dt.timedelta(days=1)), next_day)
    first = rows_within(feed, start, min(day_start(next_day), as_of)).select(F.to_date("time").alias("date"), "user_id")
    return audience.sticky_factor_of(whole_days.where("in_feed = 1").select("date", "user_id").unionByName(first).distinct())
