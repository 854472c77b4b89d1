"""Estimated distinct users from mergeable HyperLogLog sketches.

Each bucket or day keeps one sketch per task instead of every (period, user)
pair, so the shuffle carries sketches, not users. Daily sketches merge into
weeks and months, so one pass over the logs serves all three calendars. With
``lg_k = 14`` the relative standard error is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.time import bucket_start

LG_K = 14


def _active(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return feed.select("user_id", "time").unionByName(messages.select("user_id", "time"))


def daily_sketches(users: DataFrame, lg_k: int = LG_K) -> DataFrame:
    return users.groupBy(F.to_date("time").alias("date")).agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))


def approx_daily_active_users(feed: DataFrame, messages: DataFrame, lg_k: int = LG_K) -> DataFrame:
    return daily_sketches(_active(feed, messages), lg_k).select(
        "date", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate")
    )


def _rolled_up(feed: DataFrame, period: str, name: str, lg_k: int) -> DataFrame:
    return (
        daily_sketches(feed.select("user_id", "time"), lg_k)
        .groupBy(F.trunc("date", period).alias(name))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate"))
    )


def approx_weekly_active_users(feed: DataFrame, lg_k: int = LG_K) -> DataFrame:
    return _rolled_up(feed, "week", "week", lg_k).withColumnRenamed("estimate", "wau_estimate")


def approx_monthly_active_users(feed: DataFrame, lg_k: int = LG_K) -> DataFrame:
    return _rolled_up(feed, "month", "month", lg_k).withColumnRenamed("estimate", "mau_estimate")


def approx_bucket_active_users(feed: DataFrame, messages: DataFrame, lg_k: int = LG_K) -> DataFrame:
    return (
        _active(feed, messages)
        .groupBy(bucket_start("time").alias("date"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("users_estimate"))
    )
