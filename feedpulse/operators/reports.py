"""Report rows: one message per job run, and the data behind the report charts.

A message row carries the figures and the text; chart rows are long
(panel, series, x, value) tables that any plotting tool can draw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.text import fixed, percent, signed_percent, thousands
from feedpulse.operators import audience, anomaly

CHANGE_METRICS = {
    "mau": "mau_change",
    "wau": "wau_change",
    "dau": "dau_change",
    "new_users_ads": "new_ads_change",
    "new_users_organic": "new_organic_change",
}
CHANGE_LABELS = {
    "mau": "MAU",
    "wau": "WAU",
    "dau": "DAU",
    "new_users_ads": "New users (ads)",
    "new_users_organic": "New users (organic)",
}


def latest_row(df: DataFrame, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` of an aggregated series."""
    newest = Window.orderBy(F.desc(order_col))
    return df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def feed_report_of(daily: DataFrame, as_of: dt.datetime) -> DataFrame:
    last = latest_row(daily, "date")
    text = F.concat(
        F.lit("Feed report for "),
        F.date_format("date", "yyyy-MM-dd"),
        F.lit("\nDAU: "),
        thousands(F.col("dau")),
        F.lit("\nViews: "),
        thousands(F.col("views")),
        F.lit("\nLikes: "),
        thousands(F.col("likes")),
        F.lit("\nCTR: "),
        percent(F.col("ctr"), 0),
    )
    return last.select(
        F.lit("feed_report").alias("job"),
        F.lit(as_of).alias("as_of"),
        F.col("date").alias("report_date"),
        "dau",
        "views",
        "likes",
        "ctr",
        text.alias("text"),
    )


def feed_report(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    return feed_report_of(audience.feed_daily_metrics(feed, as_of), as_of)


def feed_chart_data_of(daily: DataFrame) -> DataFrame:
    return daily.select(
        "date",
        F.col("dau").cast("double").alias("dau"),
        F.col("views").cast("double").alias("views"),
        F.col("ctr").cast("double").alias("ctr"),
        F.col("likes").cast("double").alias("likes"),
    ).unpivot("date", ["dau", "views", "ctr", "likes"], "panel", "value").select("panel", "date", "value")


def feed_chart_data(feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    return feed_chart_data_of(audience.feed_daily_metrics(feed, as_of))


def app_report_of(
    dau: DataFrame, changes: DataFrame, sticky: DataFrame, shares: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """One row from the aggregated inputs: a single global aggregate over a long table of facts."""
    facts = (
        dau.select(F.lit("report_date").alias("fact"), F.col("date").alias("day"), F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("z"))
        .unionByName(
            changes.select(
                F.col("metric").alias("fact"),
                F.col("period").alias("day"),
                F.col("latest").cast("double").alias("x"),
                F.col("previous").cast("double").alias("y"),
                F.col("change").alias("z"),
            )
        )
        .unionByName(
            sticky.select(
                F.lit("sticky").alias("fact"), F.col("date").alias("day"), F.col("sticky_factor").alias("x"), F.lit(None).cast("double").alias("y"), F.lit(None).cast("double").alias("z")
            )
        )
        .unionByName(
            shares.select(
                F.lit("share").alias("fact"), F.col("dt").alias("day"), F.col("feed_share").alias("x"), F.col("message_share").alias("y"), F.lit(None).cast("double").alias("z")
            )
        )
    )

    def pick(fact: str, field: str):
        return F.max_by(F.col(field), F.when(F.col("fact") == fact, F.col("day")))

    aggs = [F.max(F.when(F.col("fact") == "report_date", F.col("day"))).alias("report_date")]
    for metric in CHANGE_METRICS:
        aggs += [
            pick(metric, "x").alias(f"_{metric}_latest"),
            pick(metric, "y").alias(f"_{metric}_previous"),
            pick(metric, "z").alias(f"_{metric}_change"),
        ]
    aggs += [
        pick("sticky", "x").alias("sticky_factor"),
        pick("share", "x").alias("feed_share"),
        pick("share", "y").alias("message_share"),
    ]
    one = facts.groupBy().agg(*aggs).where(F.col("report_date").isNotNull())
    lines = [F.lit("App report for "), F.date_format("report_date", "yyyy-MM-dd")]
    for metric, label in CHANGE_LABELS.items():
        lines += [
            F.lit(f"\n{label}: "),
            thousands(F.col(f"_{metric}_latest")),
            F.lit(" (previous "),
            thousands(F.col(f"_{metric}_previous")),
            F.lit(", change "),
            signed_percent(F.col(f"_{metric}_change"), 0),
            F.lit(")"),
        ]
    lines += [
        F.lit("\nStickiness: "),
        percent(F.col("sticky_factor"), 0),
        F.lit("\nFeed share: "),
        percent(F.col("feed_share"), 0),
        F.lit("\nMessenger share: "),
        percent(F.col("message_share"), 0),
    ]
    return one.select(
        F.lit("app_report").alias("job"),
        F.lit(as_of).alias("as_of"),
        "report_date",
        *[F.col(f"_{m}_change").alias(c) for m, c in CHANGE_METRICS.items()],
        "sticky_factor",
        "feed_share",
        "message_share",
        F.concat(*lines).alias("text"),
    )


def app_report(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    dau = audience.daily_active_users(feed, messages, as_of)
    changes = audience.period_change(feed, messages, as_of)
    sticky = audience.sticky_factor(feed, as_of)
    shares = audience.feature_share(feed, messages, as_of)
    return app_report_of(dau, changes, sticky, shares, as_of)


def app_chart_data_of(dau: DataFrame, new_users: DataFrame, shares: DataFrame, share_days: int = 8) -> DataFrame:
    dau_rows = dau.select(
        F.lit("dau").alias("panel"),
        F.col("iso_week").cast("string").alias("series"),
        F.col("date").alias("day"),
        F.col("dau").cast("double").alias("value"),
    )
    new_rows = new_users.where(F.col("source").isin("organic", "ads")).select(
        F.concat(F.lit("new_users_"), F.col("source")).alias("panel"),
        F.col("iso_week").cast("string").alias("series"),
        F.col("reg_day").alias("day"),
        F.col("cnt").cast("double").alias("value"),
    )
    newest = Window.orderBy(F.desc("dt"))
    recent = shares.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= share_days)
    share_rows = recent.select(
        F.col("dt").alias("day"), F.col("feed_share").alias("feed"), F.col("message_share").alias("message")
    ).unpivot("day", ["feed", "message"], "series", "value").select(
        F.lit("share").alias("panel"), "series", "day", F.col("value").cast("double").alias("value")
    )
    return dau_rows.unionByName(new_rows).unionByName(share_rows)


def app_chart_data(feed: DataFrame, messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    return app_chart_data_of(
        audience.daily_active_users(feed, messages, as_of),
        audience.new_users_by_source(feed, messages, as_of),
        audience.feature_share(feed, messages, as_of),
    )


def alert_messages_of(verdicts: DataFrame, as_of: dt.datetime, link: str) -> DataFrame:
    flagged = verdicts.where(F.col("severity").isNotNull())
    text = F.concat(
        F.lit("Metric "),
        F.col("name"),
        F.lit(": "),
        F.col("severity"),
        F.lit(" outlier at "),
        F.date_format("date", "yyyy-MM-dd HH:mm"),
        F.lit(" UTC.\nCurrent value: "),
        fixed(F.col("metric"), 2),
        F.lit("\nMedian: "),
        fixed(F.col("median"), 2),
        F.lit("\nDeviation: "),
        percent(F.col("med_diff"), 2),
        F.lit("\nDashboard: "),
        F.lit(link),
    )
    return flagged.select(
        F.lit("alerts").alias("job"),
        F.lit(as_of).alias("as_of"),
        "name",
        "severity",
        "metric",
        "median",
        "med_diff",
        text.alias("text"),
    )


def alert_messages(feed: DataFrame, messages: DataFrame, as_of: dt.datetime, link: str) -> DataFrame:
    return alert_messages_of(anomaly.classify_outliers(feed, messages, as_of), as_of, link)
