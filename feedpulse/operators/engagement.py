"""Daily engagement by user and by profile dimension (the daily ETL's body).

The user-day fact joins a user's feed activity (per profile: gender, age, os)
with their message counters. Both sides are aggregated to one row per user and
day before the join, so the join never sees the raw logs and skewed accounts
(a crawler, a service account) collapse in the map-side partial aggregates.

Semantics kept on purpose:

* only senders carry message counters, and only feed users reach the summary:
  someone who only receives messages, or never uses the feed, is left out;
* a user logged with two profiles on one day carries the same message counters
  on each profile row, and summed ``users_*`` count sender-receiver pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import day_start, rows_within
from feedpulse.sources.schemas import ENGAGEMENT_COUNTERS

PROFILE = ["gender", "age", "os"]
MESSAGE_COUNTERS = ["users_sent", "messages_sent", "users_received", "messages_received"]
DIMENSIONS = ("os", "gender", "age")


def report_day(as_of: dt.datetime) -> dt.date:
    """d: the day before as_of's UTC date."""
    return as_of.date() - dt.timedelta(days=1)


def rows_of_day(log: DataFrame, day: dt.date) -> DataFrame:
    """The log's rows with time in [day 00:00, day+1 00:00)."""
    return rows_of_days(log, day, day)


def rows_of_days(log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return rows_within(log, day_start(first_day), day_start(last_day + dt.timedelta(days=1)))


def gender_text(col: str = "gender") -> Column:
    """1 is male, anything else (null included) female."""
    return F.when(F.col(col) == 1, F.lit("male")).otherwise(F.lit("female"))


def feed_activity_by_day(feed: DataFrame) -> DataFrame:
    """Likes and views per (event_date, user_id, gender, age, os), for every day present."""
    return (
        feed.groupBy(
            F.to_date("time").alias("event_date"),
            "user_id",
            gender_text().alias("gender"),
            "age",
            "os",
        )
        .agg(
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
    )


def messages_sent_by_day(messages: DataFrame) -> DataFrame:
    """Per sender and day: distinct receivers and messages with a receiver."""
    return messages.groupBy(F.to_date("time").alias("event_date"), "user_id").agg(
        F.count_distinct("receiver_id").alias("users_sent"),
        F.count("receiver_id").alias("messages_sent"),
    )


def messages_received_by_day(messages: DataFrame) -> DataFrame:
    """Per receiver and day: distinct senders and messages received."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(F.to_date("time").alias("event_date"), F.col("receiver_id").alias("user_id"))
        .agg(
            F.count_distinct("user_id").alias("users_received"),
            F.count(F.lit(1)).alias("messages_received"),
        )
    )


def message_activity_by_day(messages: DataFrame) -> DataFrame:
    """Senders with their sent and received counters (0 when they received nothing)."""
    sent = messages_sent_by_day(messages)
    received = messages_received_by_day(messages)
    return sent.join(received, ["event_date", "user_id"], "left").fillna(
        0, subset=["users_received", "messages_received"]
    ).select("event_date", "user_id", "users_sent", "messages_sent", "users_received", "messages_received")


def user_day_activity_by_day(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Feed users per profile with their message counters, zero when they sent nothing."""
    activity = feed_activity_by_day(feed)
    senders = message_activity_by_day(messages)
    return (
        activity.join(senders, ["event_date", "user_id"], "left")
        .fillna(0, subset=MESSAGE_COUNTERS)
        .select("event_date", "user_id", *PROFILE, "likes", "views", *MESSAGE_COUNTERS)
    )


def user_feed_activity(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    return feed_activity_by_day(rows_of_day(feed, report_day(as_of)))


def user_messages_sent(messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return messages_sent_by_day(rows_of_day(messages, report_day(as_of)))


def user_messages_received(messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return messages_received_by_day(rows_of_day(messages, report_day(as_of)))


def user_message_activity(messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return message_activity_by_day(rows_of_day(messages, report_day(as_of)))


def user_day_activity(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    day = report_day(as_of)
    return user_day_activity_by_day(rows_of_day(feed, day), rows_of_day(messages, day))


def _counter_sums() -> list[Column]:
    return [F.sum(c).cast("bigint").alias(c) for c in ENGAGEMENT_COUNTERS]


def engagement_by(user_days: DataFrame, dimension: str) -> DataFrame:
    """The six counters summed per day and value of one profile column; null values left out."""
    return (
        user_days.where(F.col(dimension).isNotNull())
        .groupBy("event_date", dimension)
        .agg(*_counter_sums())
    )


def dimension_summary_of(user_days: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Per day, the counters of each dimension stacked as (dimension, dimension_value) rows.

    One grouping-sets aggregate replaces a union of per-dimension aggregates:
    a single shuffle of the user-day rows. Rows are labelled with ``grouping``
    so that a stored null value is told apart from a rolled-up column.
    """
    sets = [["event_date", d] for d in dimensions]
    grouped = user_days.groupingSets(sets, "event_date", *dimensions).agg(
        *_counter_sums(), *[F.grouping(d).alias(f"_g_{d}") for d in dimensions]
    )
    label = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for d in reversed(dimensions):
        active = F.col(f"_g_{d}") == 0
        label = F.when(active, F.lit(d)).otherwise(label)
        value = F.when(active, F.col(d).cast("string")).otherwise(value)
    return grouped.select(
        "event_date",
        label.alias("dimension"),
        value.alias("dimension_value"),
        *ENGAGEMENT_COUNTERS,
    ).where(F.col("dimension_value").isNotNull())


def engagement_by_os(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return engagement_by(user_day_activity(feed, messages, as_of), "os")


def engagement_by_gender(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return engagement_by(user_day_activity(feed, messages, as_of), "gender")


def engagement_by_age(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return engagement_by(user_day_activity(feed, messages, as_of), "age")


def dimension_summary(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return dimension_summary_of(user_day_activity(feed, messages, as_of))


def activity_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Each row of both logs as additive counters of its day, user and profile or receiver."""
    none = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    feed_rows = feed.select(
        F.to_date("time").alias("event_date"),
        F.lit("feed").alias("kind"),
        "user_id",
        "gender",
        "age",
        "os",
        F.lit(None).cast("bigint").alias("other_id"),
        F.when(F.col("action") == "like", one).otherwise(none).alias("likes"),
        F.when(F.col("action") == "view", one).otherwise(none).alias("views"),
        one.alias("rows"),
    )
    message_rows = messages.select(
        F.to_date("time").alias("event_date"),
        F.lit("message").alias("kind"),
        "user_id",
        F.lit(None).cast("int").alias("gender"),
        F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("os"),
        F.col("receiver_id").alias("other_id"),
        none.alias("likes"),
        none.alias("views"),
        one.alias("rows"),
    )
    return feed_rows.unionByName(message_rows)


def sum_facts(counters: DataFrame) -> DataFrame:
    """One row per fact key; also merges facts of separate parts of the logs."""
    return counters.groupBy("event_date", "kind", "user_id", "gender", "age", "os", "other_id").agg(
        *[F.sum(c).alias(c) for c in ("likes", "views", "rows")]
    )


def activity_facts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs reduced to additive facts per day.

    Feed facts are per (user, raw profile) with likes, views and rows; message
    facts are per (sender, receiver) pair with their message count. The daily
    summary follows from the facts alone, so they can be kept current by
    adding new ones instead of keeping the raw rows.
    """
    return sum_facts(activity_rows(feed, messages))


def user_day_activity_from_facts(facts: DataFrame) -> DataFrame:
    """The user-day fact of :func:`user_day_activity_by_day`, computed from activity facts."""
    feed = (
        facts.where(F.col("kind") == "feed")
        .groupBy("event_date", "user_id", gender_text().alias("gender"), "age", "os")
        .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    )
    pairs = facts.where((F.col("kind") == "message") & F.col("other_id").isNotNull())
    sent = facts.where(F.col("kind") == "message").groupBy("event_date", "user_id").agg(
        F.count("other_id").alias("users_sent"),
        F.sum(F.when(F.col("other_id").isNotNull(), F.col("rows")).otherwise(0)).alias("messages_sent"),
    )
    received = pairs.groupBy("event_date", F.col("other_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("users_received"), F.sum("rows").alias("messages_received")
    )
    senders = sent.join(received, ["event_date", "user_id"], "left").fillna(
        0, subset=["users_received", "messages_received"]
    )
    return (
        feed.join(senders, ["event_date", "user_id"], "left")
        .fillna(0, subset=MESSAGE_COUNTERS)
        .select(
            "event_date",
            "user_id",
            *PROFILE,
            F.col("likes").cast("bigint").alias("likes"),
            F.col("views").cast("bigint").alias("views"),
            *[F.col(c).cast("bigint").alias(c) for c in MESSAGE_COUNTERS],
        )
    )


def messenger_reach_daily(messages: DataFrame) -> DataFrame:
    """Per day: messages, distinct senders, receivers and sender-receiver pairs, and the share sent to oneself.

    One aggregate per (day, sender, receiver) pair is combined map-side, so a
    service account receiving a large share of all messages reaches the
    shuffle as one partial row per sender and task.
    """
    pairs = messages.groupBy(F.to_date("time").alias("date"), "user_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return pairs.groupBy("date").agg(
        F.sum("_n").alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.count("receiver_id").alias("pairs"),
        F.try_divide(
            F.sum(F.when(F.col("user_id") == F.col("receiver_id"), F.col("_n")).otherwise(0)).cast("double"),
            F.sum("_n").cast("double"),
        ).alias("self_share"),
    ).select("date", F.col("messages").cast("bigint"), "senders", "receivers", "pairs", "self_share")
