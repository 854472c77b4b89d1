"""What users do over time: active days, sessions, the weekly audience flow and the first week of new users.

Each operator first reduces the logs to a few rows per user and period, so a
crawler or service account collapses in the map-side partial aggregates and a
window over one user's rows is bounded by the calendar, not by their activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.partitions import by_key
from feedpulse.functions.time import bucket_start
from feedpulse.operators.audience import app_activity

FIRST_WEEK = 7


def user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Who was active on which day under which source, and whether in the feed, the messenger or both."""
    active = app_activity(feed, messages).withColumn("event_date", F.to_date("time")).drop("time")
    return (
        by_key(active, "event_date", "user_id")
        .groupBy("event_date", "user_id", "source")
        .agg((F.max("in_feed") == 1).alias("used_feed"), (F.max("in_messages") == 1).alias("used_messages"))
    )


def user_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a user's events over both logs, each at most ``gap_minutes`` after the one before.

    Events within one clock interval of ``gap_minutes`` always share a session,
    so they are summed first; only these intervals are ordered per user.
    """
    none = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    events = feed.select(
        "user_id",
        "time",
        F.when(F.col("action") == "view", one).otherwise(none).alias("views"),
        F.when(F.col("action") == "like", one).otherwise(none).alias("likes"),
        none.alias("messages"),
    ).unionByName(
        messages.select("user_id", "time", none.alias("views"), none.alias("likes"), one.alias("messages"))
    )
    counters = [F.sum(c).alias(c) for c in ("views", "likes", "messages")]
    intervals = events.groupBy("user_id", bucket_start("time", gap_minutes).alias("interval")).agg(
        F.min("time").alias("start"), F.max("time").alias("end"), *counters
    )
    in_order = Window.partitionBy("user_id").orderBy("interval")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    starts = intervals.withColumn("starts", F.when(pause <= gap_minutes * 60_000_000, 0).otherwise(1))
    return (
        starts.withColumn("session", F.sum("starts").over(in_order))
        .groupBy("user_id", "session")
        .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), *counters)
        .drop("session")
    )


def audience_flow(feed: DataFrame) -> DataFrame:
    """Per week, the feed users who are new, stayed, came back, or were lost since the week before."""
    weeks = feed.select("user_id", F.trunc(F.to_date("time"), "week").alias("week")).distinct()
    before = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    flow = (
        weeks.withColumn("before", before)
        .groupBy("week")
        .agg(
            F.count_if(F.col("before").isNull()).alias("new_users"),
            F.count_if(F.col("before") == F.date_sub("week", 7)).alias("retained_users"),
            F.count_if(F.col("before") < F.date_sub("week", 7)).alias("returned_users"),
            F.count(F.lit(1)).alias("users"),
        )
    )
    calendar = Window.orderBy("week")
    week_before = F.when(F.lag("week").over(calendar) == F.date_sub("week", 7), F.lag("users").over(calendar))
    return flow.withColumn(
        "lost_users", F.coalesce(week_before, F.lit(0).cast("bigint")) - F.col("retained_users")
    ).drop("users")


def activation_funnel(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per first-seen week and source, how many new users view, like and message within their first seven days.

    Users whose first seven days are not over by the last logged day are left out.
    """
    no = F.lit(False)
    did_view = F.coalesce(F.col("action") == "view", no)
    did_like = F.coalesce(F.col("action") == "like", no)
    steps = ["viewed", "liked", "messaged"]
    rows = feed.select(
        "user_id", "source", "time", did_view.alias("viewed"), did_like.alias("liked"), no.alias("messaged")
    ).unionByName(
        messages.select(
            "user_id", "source", "time", no.alias("viewed"), no.alias("liked"), F.lit(True).alias("messaged")
        )
    )
    by_source = rows.groupBy("user_id", "source", F.to_date("time").alias("day")).agg(
        *[F.max(c).alias(c) for c in steps]
    )
    last_day = app_activity(feed, messages).select(F.to_date(F.max("time"))).scalar()
    new_users = (
        by_source.groupBy("user_id", "source")
        .agg(F.min("day").alias("reg_day"))
        .where(F.date_add("reg_day", FIRST_WEEK - 1) <= last_day)
    )
    by_day = by_source.groupBy("user_id", "day").agg(*[F.max(c).alias(c) for c in steps])
    first_week = (F.col("day") >= F.col("reg_day")) & (F.col("day") < F.date_add("reg_day", FIRST_WEEK))
    reached = (
        new_users.join(by_day, "user_id")
        .where(first_week)
        .groupBy("user_id", "source", "reg_day")
        .agg(*[F.max(c).alias(c) for c in steps])
    )
    return reached.groupBy(F.trunc("reg_day", "week").alias("week"), "source").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.count_if(c).alias(c) for c in steps],
        F.count_if(F.col("viewed") & F.col("liked") & F.col("messaged")).alias("activated"),
    )
