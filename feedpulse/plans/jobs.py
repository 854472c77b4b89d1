"""The scheduled jobs: feed report, app report, 15-minute alerts and metric-store alerts.

Each job computes its rows, writes its messages to the outbox keyed by job and
run (a rerun replaces them, so a retry never sends twice) and writes its chart
rows beside them. Jobs return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import report_week_start
from feedpulse.operators import anomaly, audience, calendar, counters, metric_store, reports
from feedpulse.session import shared_dir
from feedpulse.sources import tables


def _charts_folder(charts: str, job: str, as_of: dt.datetime) -> str:
    return f"{charts.rstrip('/')}/job={job}/run={tables.run_key(as_of)}"


def feed_report_job(
    spark: SparkSession, feed: DataFrame, as_of: dt.datetime, outbox: str, charts: str
) -> DataFrame:
    daily = audience.feed_daily_metrics(feed, as_of).cache()
    try:
        folder = tables.write_outbox(reports.feed_report_of(daily, as_of), outbox, "feed_report", as_of)
        reports.feed_chart_data_of(daily).coalesce(1).write.mode("overwrite").parquet(
            _charts_folder(charts, "feed_report", as_of)
        )
    finally:
        daily.unpersist()
    return spark.read.parquet(folder)


def app_report_job(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.datetime,
    outbox: str,
    charts: str,
    stored_calendar: DataFrame | None = None,
) -> DataFrame:
    """The app report from a calendar of who was active on which day.

    With a stored calendar, the logs are read for as_of's day and for the first
    day of the stickiness window only. The activity before as_of is checkpointed
    to the shared folder, since every figure of the report reads it.
    """
    shared_dir(spark)
    active = calendar.calendar_until(feed, messages, as_of, stored_calendar).checkpoint()
    week_start = report_week_start(as_of)
    days = calendar.active_days(active, week_start)
    dau, shares = audience.dau_of(days), audience.shares_of(days)
    new_users = audience.new_users_from(calendar.first_seen(active), week_start)
    changes = audience.period_change_of(
        audience.change_series(calendar.monthly_users(active), audience.wau_of(days), dau, new_users)
    )
    sticky = calendar.sticky_factor(active, feed, as_of)
    folder = tables.write_outbox(reports.app_report_of(dau, changes, sticky, shares, as_of), outbox, "app_report", as_of)
    reports.app_chart_data_of(dau, new_users, shares).coalesce(1).write.mode("overwrite").parquet(
        _charts_folder(charts, "app_report", as_of)
    )
    return spark.read.parquet(folder)


def alert_job(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    as_of: dt.datetime,
    outbox: str,
    link: str,
    detector: anomaly.Detector = anomaly.DEFAULT,
    stored_counters: DataFrame | None = None,
) -> DataFrame:
    """Judge as_of's bucket and store one message per flagged metric; nothing when none is flagged."""
    verdicts = counters.classify_outliers(feed, messages, as_of, stored_counters, detector)
    folder = tables.write_outbox(reports.alert_messages_of(verdicts, as_of, link), outbox, "alerts", as_of)
    return spark.read.parquet(folder)


def metric_points_alert_job(
    spark: SparkSession,
    points: DataFrame,
    as_of: dt.datetime,
    outbox: str,
    verdicts_folder: str,
    link: str,
    detector: anomaly.Detector = anomaly.DEFAULT,
) -> DataFrame:
    """Judge every series' last closed quarter-hour; store one message per flagged series.

    Messages are kept per quarter-hour judged, so a retry within the next one
    replaces them: each (shard, name, bucket_start) has one message.

    The verdicts are written once and the messages are derived from the stored
    verdicts, so the detector runs a single time per run.
    """
    folder = f"{verdicts_folder.rstrip('/')}/run={tables.run_key(as_of)}"
    metric_store.metric_points_alerts(points, as_of, detector).write.mode("overwrite").parquet(folder)
    verdicts = spark.read.parquet(folder)
    flagged = verdicts.where(F.col("severity").isNotNull()).select(
        F.lit("metric_points_alerts").alias("job"),
        F.lit(as_of).alias("as_of"),
        "shard",
        "name",
        "bucket_start",
        "severity",
        F.concat(
            F.lit("Series "),
            F.col("shard"),
            F.lit(" / "),
            F.col("name"),
            F.lit(": "),
            F.col("severity"),
            F.lit(" outlier at "),
            F.date_format("bucket_start", "yyyy-MM-dd HH:mm"),
            F.lit(" UTC, value "),
            F.coalesce(F.format_number("value", 2), F.lit("n/a")),
            F.lit(", median "),
            F.coalesce(F.format_number("median", 2), F.lit("n/a")),
            F.lit("\nDashboard: "),
            F.lit(link),
        ).alias("text"),
    )
    tables.write_outbox(flagged, outbox, "metric_points_alerts", metric_store.closed_bucket(as_of), few=False)
    return verdicts
