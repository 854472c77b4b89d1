"""Audience metrics: DAU, WAU, MAU, new users by source, feature share, stickiness.

MAU, WAU and stickiness count feed users only; app DAU, new users and feature
shares count both logs, where a messenger user is the sender. Every distinct
count is exact: Spark plans ``count_distinct`` as a partial aggregate on
(period, user) followed by a count, so heavy users collapse map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.numeric import ratio, rounded_ratio
from feedpulse.functions.time import day_start, iso_weekday, report_week_start, rows_within

STICKY_WINDOW = dt.timedelta(days=30)


def until(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows with time before as_of, so a replay sees what a live run saw."""
    return rows_within(log, end=as_of)


def since(log: DataFrame, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    return rows_within(log, start, as_of)


def app_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs as (user_id, source, time, in_feed, in_messages); senders for messages."""
    feed_rows = feed.select(
        "user_id", "source", "time", F.lit(1).alias("in_feed"), F.lit(0).alias("in_messages")
    )
    message_rows = messages.select(
        "user_id", "source", "time", F.lit(0).alias("in_feed"), F.lit(1).alias("in_messages")
    )
    return feed_rows.unionByName(message_rows)


def daily_feed_metrics(feed: DataFrame) -> DataFrame:
    """date, dau, likes, views, ctr for every day present in ``feed``."""
    return (
        feed.groupBy(F.to_date("time").alias("date"))
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )


def feed_daily_metrics(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The eight full days [D-8, D-1]."""
    end = day_start(as_of.date())
    start = end - dt.timedelta(days=8)
    return daily_feed_metrics(since(feed, start, min(end, as_of)))


def feed_daily_metrics_history(feed: DataFrame) -> DataFrame:
    return daily_feed_metrics(feed)


def monthly_active_users(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    return (
        until(feed, as_of)
        .groupBy(F.trunc(F.to_date("time"), "month").alias("month"))
        .agg(F.count_distinct("user_id").alias("mau"))
    )


def weekly_active_users(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    rows = since(feed, day_start(report_week_start(as_of)), as_of)
    return wau_of(rows.select("user_id", F.to_date("time").alias("date"), F.lit(1).alias("in_feed")))


def _reported_days(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Both logs since the Monday of eight days ago, with their ``date``."""
    start = day_start(report_week_start(as_of))
    return app_activity(since(feed, start, as_of), since(messages, start, as_of)).withColumn("date", F.to_date("time"))


def daily_active_users(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return dau_of(_reported_days(feed, messages, as_of))


def user_first_seen(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """reg_day: first active day per (user_id, source), both logs, all history."""
    return (
        app_activity(until(feed, as_of), until(messages, as_of))
        .groupBy("user_id", "source")
        .agg(F.to_date(F.min("time")).alias("reg_day"))
    )


def new_users_from(first_seen: DataFrame, start: dt.date) -> DataFrame:
    """New users per (reg_day, source) on or after ``start``; a user with two sources counts under each."""
    return (
        first_seen.where(F.col("reg_day") >= F.lit(start))
        .groupBy("reg_day", "source")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            iso_weekday("reg_day").alias("day_of_week"),
            F.weekofyear("reg_day").alias("iso_week"),
            "reg_day",
            "cnt",
            "source",
        )
    )


def new_users_by_source(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return new_users_from(user_first_seen(feed, messages, as_of), report_week_start(as_of))


def feature_share(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return shares_of(_reported_days(feed, messages, as_of))


def sticky_factor(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Daily feed users over the feed users of [as_of - 30 days, D 00:00), rounded half to even."""
    rows = since(feed, as_of - STICKY_WINDOW, min(day_start(as_of.date()), as_of))
    return sticky_factor_of(rows.select(F.to_date("time").alias("date"), "user_id").distinct())


def sticky_factor_of(pairs: DataFrame) -> DataFrame:
    """Stickiness from a window's distinct (date, user_id) pairs.

    The pairs give each day's users and, through each user's first day, the
    window's distinct users, which a sum over the (at most 31-row) daily series
    spreads to every day.
    """
    daily = pairs.groupBy("date").agg(F.count(F.lit(1)).alias("dau"))
    newcomers = (
        pairs.groupBy("user_id")
        .agg(F.min("date").alias("date"))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    whole_window = Window.partitionBy()
    return (
        daily.join(newcomers, "date", "left")
        .withColumn("window_users", F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(whole_window).cast("bigint"))
        .select(
            "date",
            "dau",
            "window_users",
            rounded_ratio(F.col("dau"), F.col("window_users"), 2).alias("sticky_factor"),
        )
    )


def sticky_factor_history(feed: DataFrame, run_time: dt.time = dt.time(11, 0)) -> DataFrame:
    """The stickiness each daily report would have shown, for every report day of the log.

    For report day r the window is [r - 30 days at run_time, r 00:00). Instead of
    re-running the window per day, each user's active days become coverage
    intervals of report days (a full day covers r in [day+1, day+29]; a day with
    activity at or after run_time also covers r = day+30). Overlapping intervals
    are merged per user, and a sweep over interval starts and ends gives the
    window's distinct users for every r at once, exactly.
    """
    cutoff = run_time.hour * 3600 + run_time.minute * 60 + run_time.second
    seconds = F.col("time").cast("long") - F.unix_timestamp(F.to_date("time").cast("timestamp"))
    user_days = feed.groupBy(F.to_date("time").alias("day"), "user_id").agg(
        F.max(seconds).alias("last_second")
    )
    late = F.col("last_second") >= F.lit(cutoff)
    days_back = STICKY_WINDOW.days
    covered = user_days.select(
        "user_id",
        "day",
        F.date_add("day", 1).alias("first_r"),
        F.when(late, F.date_add("day", days_back)).otherwise(F.date_add("day", days_back - 1)).alias("last_r"),
    )
    by_user = Window.partitionBy("user_id").orderBy("first_r")
    reach = F.max(F.date_add("last_r", 1)).over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    islands = (
        covered.withColumn("new_island", F.when(reach.isNull() | (F.col("first_r") > reach), 1).otherwise(0))
        .withColumn("island", F.sum("new_island").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "island")
        .agg(F.min("first_r").alias("first_r"), F.max("last_r").alias("last_r"))
    )
    steps = islands.select(F.col("first_r").alias("r"), F.lit(1).alias("step")).unionByName(
        islands.select(F.date_add("last_r", 1).alias("r"), F.lit(-1).alias("step"))
    )
    deltas = steps.groupBy("r").agg(F.sum("step").alias("step"))
    bounds = user_days.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    report_days = bounds.select(
        F.explode(F.sequence(F.date_add("first_day", 1), F.date_add("last_day", 1))).alias("r")
    )
    # series over report days only: cumulative sums over an aggregated calendar
    calendar = Window.orderBy("r").rangeBetween(Window.unboundedPreceding, 0)
    window_users = (
        report_days.join(deltas, "r", "full")
        .fillna(0, subset=["step"])
        .withColumn("window_users", F.sum("step").over(calendar))
    )
    daily = user_days.groupBy("day").agg(
        F.count(F.lit(1)).alias("full_dau"), F.count_if(late).alias("late_dau")
    )
    latest = (
        report_days.select("r", F.lit(None).cast("date").alias("day"))
        .unionByName(daily.select(F.date_add("day", 1).alias("r"), "day"))
        .withColumn("latest_day", F.max("day").over(calendar))
        .where(F.col("day").isNull())
        .select("r", "latest_day")
    )
    return (
        latest.join(report_days, "r")
        .join(daily, latest["latest_day"] == daily["day"], "left")
        .join(window_users.select("r", "window_users"), "r")
        .withColumn("gap", F.datediff("r", "latest_day"))
        .withColumn(
            "dau",
            F.when(F.col("gap") < days_back, F.col("full_dau")).when(
                (F.col("gap") == days_back) & (F.col("late_dau") > 0), F.col("late_dau")
            ),
        )
        .where(F.col("dau").isNotNull())
        .select(
            F.col("r").alias("report_date"),
            F.col("latest_day").alias("date"),
            F.col("dau").cast("bigint").alias("dau"),
            F.col("window_users").cast("bigint").alias("window_users"),
            rounded_ratio(F.col("dau"), F.col("window_users"), 2).alias("sticky_factor"),
        )
    )


def wau_of(days: DataFrame) -> DataFrame:
    """Distinct feed users per week of some days' activity."""
    return (
        days.where(F.col("in_feed") == 1)
        .groupBy(F.trunc("date", "week").alias("week"))
        .agg(F.count_distinct("user_id").alias("wau"))
    )


def dau_of(days: DataFrame) -> DataFrame:
    """Distinct app users per day."""
    return (
        days.groupBy("date")
        .agg(F.count_distinct("user_id").alias("dau"))
        .select(F.weekofyear("date").alias("iso_week"), iso_weekday("date").alias("day_of_week"), "date", "dau")
    )


def shares_of(days: DataFrame) -> DataFrame:
    """Per day, shares of active users with a feed row and with a sent message.

    One flag aggregate per (day, user) replaces the left joins of a users table
    with the feed and messenger tables, so nobody is counted twice and unmatched
    ids never turn into phantom users.
    """
    per_user = days.groupBy(F.col("date").alias("dt"), "user_id").agg(
        F.max("in_feed").alias("in_feed"), F.max("in_messages").alias("in_messages")
    )
    return per_user.groupBy("dt").agg(
        ratio(F.sum("in_feed"), F.count(F.lit(1))).alias("feed_share"),
        ratio(F.sum("in_messages"), F.count(F.lit(1))).alias("message_share"),
    )


def period_change_of(series: DataFrame) -> DataFrame:
    """Latest and previous value per metric of a (metric, period, value) series.

    ``previous`` is the row just before the latest in period order, whatever the
    gap; change is null with a single row or a zero previous value.
    """
    in_order = Window.partitionBy("metric").orderBy("period")
    newest = Window.partitionBy("metric").orderBy(F.desc("period"))
    return (
        series.withColumn("previous", F.lag("value").over(in_order))
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(
            "metric",
            "period",
            F.col("value").cast("bigint").alias("latest"),
            F.col("previous").cast("bigint").alias("previous"),
            (ratio(F.col("value"), F.col("previous")) - F.lit(1.0)).alias("change"),
        )
    )


def change_series(mau: DataFrame, wau: DataFrame, dau: DataFrame, new_users: DataFrame) -> DataFrame:
    parts = [
        mau.select(F.lit("mau").alias("metric"), F.col("month").alias("period"), F.col("mau").alias("value")),
        wau.select(F.lit("wau").alias("metric"), F.col("week").alias("period"), F.col("wau").alias("value")),
        dau.select(F.lit("dau").alias("metric"), F.col("date").alias("period"), F.col("dau").alias("value")),
        new_users.where(F.col("source").isin("ads", "organic")).select(
            F.concat(F.lit("new_users_"), F.col("source")).alias("metric"),
            F.col("reg_day").alias("period"),
            F.col("cnt").alias("value"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def period_change(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return period_change_of(
        change_series(
            monthly_active_users(feed, as_of),
            weekly_active_users(feed, as_of),
            daily_active_users(feed, messages, as_of),
            new_users_by_source(feed, messages, as_of),
        )
    )


def feed_metrics_by_exp_group(feed: DataFrame) -> DataFrame:
    """DAU, likes, views and CTR per day and A/B group, for comparing experiment groups."""
    return (
        feed.groupBy(F.to_date("time").alias("date"), "exp_group")
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views"),
        )
        .withColumn("ctr", ratio(F.col("likes"), F.col("views")))
    )


def top_posts_daily(feed: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed posts of each day with their views, likes, CTR and viewers.

    Post popularity is heavily skewed; the (day, post) aggregate is combined
    map-side, so a viral post reaches the shuffle as one partial row per task.
    Ties in views are broken by likes, then by the smaller post id.
    """
    per_post = feed.groupBy(F.to_date("time").alias("date"), "post_id").agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
        F.count_distinct(F.when(F.col("action") == "view", F.col("user_id"))).alias("viewers"),
    )
    ranking = Window.partitionBy("date").orderBy(F.desc("views"), F.desc("likes"), F.asc("post_id"))
    return (
        per_post.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= F.lit(top))
        .select("date", "rank", "post_id", "views", "likes", ratio(F.col("likes"), F.col("views")).alias("ctr"), "viewers")
    )


RETENTION_DAYS = (1, 7, 14, 28)


def retention_by_cohort(feed: DataFrame, messages: DataFrame, days_after: tuple[int, ...] = RETENTION_DAYS) -> DataFrame:
    """Share of each (first-seen week, source) cohort active N days after its first-seen day.

    A user is active on a day with a feed row or a sent message. Each cohort
    member is expanded to its N target days and equi-joined with the distinct
    (user, day) activity, so no user's days are paired with each other.
    Cohort members whose day N lies after the last logged day are not counted
    in that N's denominator.
    """
    activity = app_activity(feed, messages)
    active_days = activity.select("user_id", F.to_date("time").alias("day")).distinct()
    first = activity.groupBy("user_id", "source").agg(F.to_date(F.min("time")).alias("reg_day"))
    last_day = activity.select(F.to_date(F.max("time"))).scalar()
    targets = first.select(
        "user_id",
        "source",
        F.trunc("reg_day", "week").alias("cohort_week"),
        F.explode(F.array(*[F.lit(n) for n in days_after])).alias("days_after"),
        "reg_day",
    ).withColumn("day", F.date_add("reg_day", F.col("days_after")))
    observed = targets.where(F.col("day") <= last_day)
    joined = observed.join(active_days.withColumn("_active", F.lit(1)), ["user_id", "day"], "left")
    return joined.groupBy("cohort_week", "source", "days_after").agg(
        F.count(F.lit(1)).alias("cohort_users"),
        F.count("_active").alias("retained_users"),
        ratio(F.count("_active"), F.count(F.lit(1))).alias("retention"),
    )
