"""Differences between A/B groups, with their significance.

Users are the unit of assignment, so they are the unit of the variance: a few
heavy users widen it as they should, and a ratio such as CTR is judged by how far
each user is from the group's own ratio (the delta method).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.numeric import normal_p_value, ratio

#: Each metric's numerator and denominator, summed over a group's users.
METRICS = {"ctr": ("likes", "views"), "likes": ("likes", "users"), "views": ("views", "users"), "messages": ("messages", "users")}


def user_totals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Likes, views and messages of every user of either log who was seen in a single group."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    action = lambda kind: F.when(F.col("action") == kind, one).otherwise(none).alias(f"{kind}s")
    rows = feed.select("user_id", "exp_group", action("like"), action("view"), none.alias("messages")).unionByName(
        messages.select("user_id", "exp_group", none.alias("likes"), none.alias("views"), one.alias("messages"))
    )
    return (
        rows.groupBy("user_id")
        .agg(F.min("exp_group").alias("exp_group"), F.max("exp_group").alias("last_group"), *[F.sum(c).alias(c) for c in ("likes", "views", "messages")])
        .where(F.col("exp_group") == F.col("last_group"))
        .select("user_id", "exp_group", "likes", "views", "messages", one.alias("users"))
    )


def group_metrics(users: DataFrame) -> DataFrame:
    """Per group and metric: its users, value and the value's variance."""
    sums = users.groupBy("exp_group").agg(*[F.sum(c).alias(f"sum_{c}") for c in ("likes", "views", "messages", "users")])
    values = sums.select("*", *[ratio(F.col(f"sum_{x}"), F.col(f"sum_{y}")).alias(f"value_{name}") for name, (x, y) in METRICS.items()])

    def residuals(name: str, x: str, y: str) -> Column:
        return F.sum(F.pow(F.col(x) - F.col(f"value_{name}") * F.col(y), F.lit(2))).alias(f"residuals_{name}")

    spread = users.join(values, "exp_group").groupBy("exp_group", *values.columns[1:]).agg(*[residuals(n, *xy) for n, xy in METRICS.items()])
    n = F.col("sum_users").cast("double")
    rows = [
        F.struct(
            F.lit(name).alias("metric"), F.col("sum_users").alias("users"), F.col(f"value_{name}").alias("value"),
            F.try_divide(
                F.try_divide(n, n - 1) * F.col(f"residuals_{name}"), F.pow(F.col(f"sum_{y}").cast("double"), F.lit(2))
            ).alias("variance"),
        )
        for name, (_, y) in METRICS.items()
    ]
    return spread.select("exp_group", F.inline(F.array(*rows)))


def experiment_results(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every metric's difference between each pair of groups, its standard error and two-sided p-value."""
    stats = group_metrics(user_totals(feed, messages))
    named = lambda side: stats.select("metric", *[F.col(c).alias(f"{c}_{side}") for c in ("exp_group", "users", "value", "variance")])
    difference = F.col("value_b") - F.col("value_a")
    std_error = F.sqrt(F.col("variance_a") + F.col("variance_b"))
    return (
        named("a").join(named("b"), "metric").where("exp_group_a < exp_group_b")
        .select(
            "metric", F.col("exp_group_a").alias("group_a"), F.col("exp_group_b").alias("group_b"), "users_a", "users_b",
            "value_a", "value_b", difference.alias("difference"), std_error.alias("std_error"),
        )
        .withColumn("p_value", normal_p_value(F.try_divide("difference", "std_error")))
    )
