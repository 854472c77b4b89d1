"""Data quality of the raw logs and of the loaded engagement table.

Rows equal in every column (nulls equal) are copies of one delivery. Values pass
through cleaning unchanged: nothing is trimmed, case-folded or repaired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.partitions import by_key
from feedpulse.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

VALID_ACTIONS = ("view", "like")
PROFILE = ("gender", "age", "os", "source")
#: Copies of a row share these; few other rows do.
EVENT = ("user_id", "time")


def feed_row_valid() -> Column:
    """Action is exactly 'view' or 'like'; null is invalid."""
    return F.coalesce(F.col("action").isin(*VALID_ACTIONS), F.lit(False))


def message_row_valid() -> Column:
    return F.col("receiver_id").isNotNull()


def clean(log: DataFrame, valid: Column, columns: list[str]) -> DataFrame:
    return by_key(log.where(valid).select(*columns), *EVENT).distinct()


def rejected(log: DataFrame, valid: Column, columns: list[str], reason: str) -> DataFrame:
    """Each distinct rejected row once, with its reason."""
    return clean(log, ~valid, columns).withColumn("reason", F.lit(reason))


def clean_feed_actions(feed: DataFrame) -> DataFrame:
    return clean(feed, feed_row_valid(), FEED_ACTIONS.fieldNames())


def clean_message_actions(messages: DataFrame) -> DataFrame:
    return clean(messages, message_row_valid(), MESSAGE_ACTIONS.fieldNames())


def feed_rejects(feed: DataFrame) -> DataFrame:
    return rejected(feed, feed_row_valid(), FEED_ACTIONS.fieldNames(), "bad_action")


def message_rejects(messages: DataFrame) -> DataFrame:
    return rejected(messages, message_row_valid(), MESSAGE_ACTIONS.fieldNames(), "no_receiver")


def _daily_quality(log: DataFrame, table_name: str, valid: Column, columns: list[str]) -> DataFrame:
    """rows, repeated rows, invalid rows and rows missing a profile value per day.

    One aggregate on the whole row gives each distinct row and its copy count;
    the daily counts are sums over it.
    """
    missing = F.lit(False)
    for c in PROFILE:
        missing = missing | F.col(c).isNull()
    copies = by_key(log.select(*columns), *EVENT).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(F.to_date("time").alias("date")).agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(~valid, F.col("_n")).otherwise(0)).alias("invalid_rows"),
        F.sum(F.when(missing, F.col("_n")).otherwise(0)).alias("null_profile_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def log_quality_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return _daily_quality(feed, "feed_actions", feed_row_valid(), FEED_ACTIONS.fieldNames()).unionByName(
        _daily_quality(messages, "message_actions", message_row_valid(), MESSAGE_ACTIONS.fieldNames())
    ).select(
        "table_name",
        "date",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "repeated_rows", "invalid_rows", "null_profile_rows")],
    )


def multi_profile_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(date, user) pairs logged with more than one distinct os or source that day.

    All of a user's day is in one task, where each value is kept once and counted.
    """
    profile = [F.to_date("time").alias("date"), "user_id", "os", "source"]
    profiles = by_key(feed.select(*profile).unionByName(messages.select(*profile)), "date", "user_id").distinct()
    values = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in ("os", "source")])
    known = lambda name: F.count_if((F.col("name") == name) & F.col("value").isNotNull()).alias(f"{name}_values")
    return (
        profiles.select("date", "user_id", F.inline(values))
        .distinct()
        .groupBy("date", "user_id")
        .agg(known("os"), known("source"))
        .where((F.col("os_values") > 1) | (F.col("source_values") > 1))
    )


def engagement_table_audit(engagement: DataFrame) -> DataFrame:
    """Per day: double loads, null values, dimensions present and the spread of totals between them."""
    columns = engagement.columns
    copies = engagement.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_day = copies.groupBy("event_date").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(F.col("dimension_value").isNull(), F.col("_n")).otherwise(0)).alias("null_values"),
        F.count_distinct("dimension").alias("dimensions"),
    )
    per_dimension = copies.groupBy("event_date", "dimension").agg(
        F.sum(F.col("views") * F.col("_n")).alias("views"),
        F.sum(F.col("messages_sent") * F.col("_n")).alias("messages_sent"),
    )
    spreads = per_dimension.groupBy("event_date").agg(
        (F.max("views") - F.min("views")).alias("views_spread"),
        (F.max("messages_sent") - F.min("messages_sent")).alias("messages_sent_spread"),
    )
    return per_day.join(spreads, "event_date", "left").select(
        "event_date",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "repeated_rows", "null_values", "dimensions", "views_spread", "messages_sent_spread")
        ],
    )
