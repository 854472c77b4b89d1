"""Laws the metrics obey on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedpulse.operators import audience, estimates, quality
from feedpulse.plans import runs
from feedpulse.sources import logs
from feedpulse.sources.schemas import ENGAGEMENT_COUNTERS


def test_gender_totals_cover_every_feed_user(spark, sf01):
    summary = runs.dimension_summary(spark, sf01)
    totals = {
        r.dimension: tuple(r[c] for c in ENGAGEMENT_COUNTERS)
        for r in summary.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ENGAGEMENT_COUNTERS]).collect()
    }
    user_days = runs.user_day_activity(spark, sf01)
    expected = tuple(user_days.agg(*[F.sum(c) for c in ENGAGEMENT_COUNTERS]).first())
    assert totals["gender"] == expected
    assert all(a <= b for a, b in zip(totals["os"], expected))
    assert all(a <= b for a, b in zip(totals["age"], expected))


def test_daily_weekly_monthly_users_nest(spark, sf01):
    feed = logs.feed_actions(spark, sf01)
    as_of = runs.as_of_instant(runs.REPORT_AS_OF)
    daily = audience.daily_feed_metrics(feed.where(F.col("time") < F.lit(as_of)))
    weekly = audience.weekly_active_users(feed, as_of)
    monthly = audience.monthly_active_users(feed, as_of)
    d = daily.groupBy(F.trunc("date", "week").alias("week")).agg(F.max("dau").alias("dau"))
    assert d.join(weekly, "week").where("dau > wau").count() == 0
    m = daily.groupBy(F.trunc("date", "month").alias("month")).agg(F.max("dau").alias("dau"))
    assert m.join(monthly, "month").where("dau > mau").count() == 0


def test_input_order_does_not_change_results(spark, sf01):
    feed = logs.feed_actions(spark, sf01)
    messages = logs.message_actions(spark, sf01)
    as_of = runs.as_of_instant(runs.REPORT_AS_OF)
    a = audience.feature_share(feed, messages, as_of).collect()
    b = audience.feature_share(feed.orderBy(F.rand(7)), messages.orderBy(F.rand(8)), as_of).collect()
    assert sorted(a) == sorted(b)


def test_cleaning_twice_changes_nothing(spark, odd):
    feed = logs.feed_actions(spark, odd)
    once = quality.clean_feed_actions(feed)
    twice = quality.clean_feed_actions(once)
    assert once.count() == twice.count() == once.distinct().count()


def test_estimates_are_within_five_percent(spark, odd):
    feed = logs.feed_actions(spark, odd)
    messages = logs.message_actions(spark, odd)
    users = feed.select("user_id", "time").unionByName(messages.select("user_id", "time"))
    exact_daily = users.groupBy(F.to_date("time").alias("date")).agg(F.count_distinct("user_id").alias("exact"))
    cases = [
        (estimates.approx_daily_active_users(feed, messages), "dau_estimate", exact_daily, "date"),
        (
            estimates.approx_weekly_active_users(feed),
            "wau_estimate",
            feed.groupBy(F.trunc(F.to_date("time"), "week").alias("week")).agg(F.count_distinct("user_id").alias("exact")),
            "week",
        ),
        (
            estimates.approx_monthly_active_users(feed),
            "mau_estimate",
            feed.groupBy(F.trunc(F.to_date("time"), "month").alias("month")).agg(F.count_distinct("user_id").alias("exact")),
            "month",
        ),
    ]
    for estimate, column, exact, key in cases:
        joined = estimate.join(exact, key, "full")
        assert joined.where(F.col(column).isNull() | F.col("exact").isNull()).count() == 0
        assert joined.where(F.abs(F.col(column) - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    buckets = runs.approx_bucket_active_users(spark, odd).join(runs.bucket_active_users(spark, odd, "9999-01-01"), "date", "full")
    assert buckets.where(F.col("users_estimate").isNull() | F.col("metric").isNull()).count() == 0
    assert buckets.where(F.abs(F.col("users_estimate") - F.col("metric")) > 0.05 * F.col("metric")).count() == 0


def test_user_days_from_facts_equal_user_days_from_rows(spark, odd):
    from feedpulse.operators import engagement

    feed, messages = logs.feed_actions(spark, odd), logs.message_actions(spark, odd)
    from_rows = engagement.user_day_activity_by_day(feed, messages)
    from_facts = engagement.user_day_activity_from_facts(engagement.activity_facts(feed, messages))
    assert from_rows.exceptAll(from_facts).count() == 0 and from_facts.exceptAll(from_rows).count() == 0
