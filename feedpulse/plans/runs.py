"""One entry point per query: ``name(spark, tables_dir, **parameters) -> DataFrame``.

``tables_dir`` holds the stored tables as ``<name>.parquet``, or is
``catalog:<database>`` for tables stored by name. Parameters default
to the replay times below, inside the 13 weeks of logged activity; a scheduled
deployment passes its own run time. Jobs that store tables write them to a new
folder for the run inside the cluster's shared checkpoint folder, never into
``tables_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.time import as_day, as_instant, day_start, rows_within
from feedpulse.operators import (
    anomaly, audience, counters, engagement, estimates, experiments, forecast,
    journeys, metric_store, quality, reports,
)
from feedpulse.plans import bucket_counters, etl, event_logs, first_seen, jobs, user_calendar, user_days
from feedpulse.session import run_dir, use_utc
from feedpulse.sources import day_tables, logs, tables

# Replay times used when no run time is given: a daily report at 11:00, the
# daily load at 13:00, and a 15-minute alert run 10 minutes into its bucket.
REPORT_AS_OF = "2026-05-20T11:00:00+00:00"
LOAD_AS_OF = "2026-05-20T13:00:00+00:00"
ALERT_AS_OF = "2026-05-25T10:10:00+00:00"
METRIC_ALERT_AS_OF = "2026-05-25T10:10:00+00:00"
BACKFILL_DAYS = ("2026-05-01", "2026-05-21")
DASHBOARD_LINK = "https://dashboards.example.com/app-metrics"


def _logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return logs.feed_actions(spark, tables_dir), logs.message_actions(spark, tables_dir)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return logs.feed_actions(spark, tables_dir)


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return logs.metric_points(spark, tables_dir)


# Daily engagement ------------------------------------------------------------------------


def user_feed_activity(spark, tables_dir, as_of=LOAD_AS_OF):
    """Likes and views of day d = date(as_of) - 1 per user and profile (gender, age, os)."""
    return engagement.user_feed_activity(_feed(spark, tables_dir), as_of_instant(as_of))


def user_messages_sent(spark, tables_dir, as_of=LOAD_AS_OF):
    """Messages sent and distinct receivers per sender on day d."""
    _, messages = _logs(spark, tables_dir)
    return engagement.user_messages_sent(messages, as_of_instant(as_of))


def user_messages_received(spark, tables_dir, as_of=LOAD_AS_OF):
    """Messages received and distinct senders per receiver on day d."""
    _, messages = _logs(spark, tables_dir)
    return engagement.user_messages_received(messages, as_of_instant(as_of))


def user_message_activity(spark, tables_dir, as_of=LOAD_AS_OF):
    """Senders of day d with their sent counters and received counters (0 when none)."""
    _, messages = _logs(spark, tables_dir)
    return engagement.user_message_activity(messages, as_of_instant(as_of))


def user_day_activity(spark, tables_dir, as_of=LOAD_AS_OF):
    """Feed users of day d per profile with likes, views and their message counters."""
    return engagement.user_day_activity(*_logs(spark, tables_dir), as_of_instant(as_of))


def engagement_by_os(spark, tables_dir, as_of=LOAD_AS_OF):
    """Day d's six engagement counters summed per os."""
    return engagement.engagement_by_os(*_logs(spark, tables_dir), as_of_instant(as_of))


def engagement_by_gender(spark, tables_dir, as_of=LOAD_AS_OF):
    """Day d's six engagement counters summed per gender."""
    return engagement.engagement_by_gender(*_logs(spark, tables_dir), as_of_instant(as_of))


def engagement_by_age(spark, tables_dir, as_of=LOAD_AS_OF):
    """Day d's six engagement counters summed per age."""
    return engagement.engagement_by_age(*_logs(spark, tables_dir), as_of_instant(as_of))


def dimension_summary(spark, tables_dir, as_of=LOAD_AS_OF):
    """Day d's engagement by os, gender and age as (dimension, dimension_value) rows."""
    return engagement.dimension_summary(*_logs(spark, tables_dir), as_of_instant(as_of))


def _engagement_copy(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A copy of the stored engagement table for this run, in the catalog."""
    target = day_tables.new_name(job)
    stored = logs.engagement_daily(spark, tables_dir)
    day_tables.create_table(spark, target, stored.schema)
    day_tables.replace_days(stored, target)
    return target


def load_dimension_summary(spark, tables_dir, as_of=LOAD_AS_OF, target=None):
    """The daily load: replace day d in the engagement table (a fresh copy by default); returns the table."""
    feed, messages = _logs(spark, tables_dir)
    target = target or _engagement_copy(spark, tables_dir, "load_dimension_summary")
    return etl.load_dimension_summary(spark, feed, messages, target, as_of_instant(as_of))


def engagement_backfill(spark, tables_dir, first_day=BACKFILL_DAYS[0], last_day=BACKFILL_DAYS[1], target=None):
    """Load every day of [first_day, last_day] into the engagement table, resumably; returns the table."""
    feed, messages = _logs(spark, tables_dir)
    target = target or _engagement_copy(spark, tables_dir, "engagement_backfill")
    return etl.engagement_backfill(spark, feed, messages, target, as_day(first_day), as_day(last_day))


# Audience --------------------------------------------------------------------------------


def feed_daily_metrics(spark, tables_dir, as_of=REPORT_AS_OF):
    """Feed DAU, likes, views and CTR for the eight full days before as_of."""
    return audience.feed_daily_metrics(_feed(spark, tables_dir), as_of_instant(as_of))


def feed_daily_metrics_history(spark, tables_dir):
    """Feed DAU, likes, views and CTR for every day of the log."""
    return audience.feed_daily_metrics_history(_feed(spark, tables_dir))


def monthly_active_users(spark, tables_dir, as_of=REPORT_AS_OF):
    """Distinct feed users per calendar month before as_of."""
    return audience.monthly_active_users(_feed(spark, tables_dir), as_of_instant(as_of))


def weekly_active_users(spark, tables_dir, as_of=REPORT_AS_OF):
    """Distinct feed users per Monday week since the Monday of eight days ago."""
    return audience.weekly_active_users(_feed(spark, tables_dir), as_of_instant(as_of))


def daily_active_users(spark, tables_dir, as_of=REPORT_AS_OF):
    """Distinct app users (feed or sent messages) per day since the Monday of eight days ago."""
    return audience.daily_active_users(*_logs(spark, tables_dir), as_of_instant(as_of))


def user_first_seen(spark, tables_dir, as_of=REPORT_AS_OF):
    """First active day per (user, source) over both logs before as_of."""
    return audience.user_first_seen(*_logs(spark, tables_dir), as_of_instant(as_of))


def user_first_seen_merge(spark, tables_dir, days=None, days_per_merge=31, table=None):
    """Merge ``days`` (default: every day of both logs) into a stored first-seen table."""
    feed, messages = _logs(spark, tables_dir)
    if days is None:
        bounds = (
            feed.select("time").unionByName(messages.select("time"))
            .agg(F.to_date(F.min("time")).alias("a"), F.to_date(F.max("time")).alias("b"))
            .first()
        )
        days = [bounds["a"] + dt.timedelta(days=i) for i in range((bounds["b"] - bounds["a"]).days + 1)]
    table = table or f"{run_dir(spark, 'user_first_seen_merge')}/first_seen"
    if isinstance(days, str):
        days = days.split(",")
    return first_seen.merge_days(spark, table, feed, messages, [as_day(d) for d in days], int(days_per_merge))


def new_users_by_source(spark, tables_dir, as_of=REPORT_AS_OF):
    """New users per first-seen day and source since the Monday of eight days ago."""
    return audience.new_users_by_source(*_logs(spark, tables_dir), as_of_instant(as_of))


def feature_share(spark, tables_dir, as_of=REPORT_AS_OF):
    """Per day, the shares of active users who used the feed and who sent messages."""
    return audience.feature_share(*_logs(spark, tables_dir), as_of_instant(as_of))


def sticky_factor(spark, tables_dir, as_of=REPORT_AS_OF):
    """Daily feed users over the feed users of the trailing 30 days, per day."""
    return audience.sticky_factor(_feed(spark, tables_dir), as_of_instant(as_of))


def sticky_factor_history(spark, tables_dir, run_time="11:00"):
    """The stickiness every daily report run at ``run_time`` would have shown."""
    return audience.sticky_factor_history(_feed(spark, tables_dir), dt.time.fromisoformat(run_time))


def period_change(spark, tables_dir, as_of=REPORT_AS_OF):
    """Latest, previous and relative change of MAU, WAU, app DAU and new users by source."""
    return audience.period_change(*_logs(spark, tables_dir), as_of_instant(as_of))


def approx_daily_active_users(spark, tables_dir):
    """HyperLogLog estimate of daily app users over the whole logs."""
    return estimates.approx_daily_active_users(*_logs(spark, tables_dir))


def approx_weekly_active_users(spark, tables_dir):
    """HyperLogLog estimate of weekly feed users, merged from daily sketches."""
    return estimates.approx_weekly_active_users(_feed(spark, tables_dir))


def approx_monthly_active_users(spark, tables_dir):
    """HyperLogLog estimate of monthly feed users, merged from daily sketches."""
    return estimates.approx_monthly_active_users(_feed(spark, tables_dir))


def approx_bucket_active_users(spark, tables_dir):
    """HyperLogLog estimate of app users per quarter-hour."""
    return estimates.approx_bucket_active_users(*_logs(spark, tables_dir))


# Reports ---------------------------------------------------------------------------------


def feed_report(spark, tables_dir, as_of=REPORT_AS_OF, outbox=None, charts=None):
    """The daily feed report: message to the outbox and chart rows; returns the stored message."""
    folder = run_dir(spark, "feed_report")
    return jobs.feed_report_job(
        spark, _feed(spark, tables_dir), as_of_instant(as_of), outbox or f"{folder}/outbox", charts or f"{folder}/charts"
    )


def feed_chart_data(spark, tables_dir, as_of=REPORT_AS_OF):
    """The feed report's chart rows: DAU, views, CTR and likes per day."""
    return reports.feed_chart_data(_feed(spark, tables_dir), as_of_instant(as_of))


def app_report(spark, tables_dir, as_of=REPORT_AS_OF, outbox=None, charts=None, calendar_table=None):
    """The daily app report: message to the outbox and chart rows; returns the stored message.

    Days before as_of's can come from a stored calendar (see ``load_user_calendar``).
    """
    folder = run_dir(spark, "app_report")
    feed, messages = _logs(spark, tables_dir)
    stored = None if calendar_table is None else spark.table(calendar_table)
    return jobs.app_report_job(
        spark, feed, messages, as_of_instant(as_of), outbox or f"{folder}/outbox", charts or f"{folder}/charts", stored
    )


def app_chart_data(spark, tables_dir, as_of=REPORT_AS_OF):
    """The app report's chart rows: DAU and new users by week and day, recent shares."""
    return reports.app_chart_data(*_logs(spark, tables_dir), as_of_instant(as_of))


# Quarter-hour metrics and alerts ---------------------------------------------------------


def bucket_active_users(spark, tables_dir, as_of=ALERT_AS_OF):
    """Distinct app users per quarter-hour before as_of."""
    return anomaly.bucket_active_users(*_logs(spark, tables_dir), as_of_instant(as_of))


def bucket_feed_metrics(spark, tables_dir, as_of=ALERT_AS_OF):
    """Likes, views and CTR per quarter-hour before as_of."""
    return anomaly.bucket_feed_metrics(_feed(spark, tables_dir), as_of_instant(as_of))


def bucket_messages(spark, tables_dir, as_of=ALERT_AS_OF):
    """Messages sent per quarter-hour before as_of."""
    _, messages = _logs(spark, tables_dir)
    return anomaly.bucket_messages(messages, as_of_instant(as_of))


def bucket_metrics_all(spark, tables_dir, as_of=ALERT_AS_OF):
    """The five alerting metrics per quarter-hour in one long table."""
    return anomaly.bucket_metrics_all(*_logs(spark, tables_dir), as_of_instant(as_of))


def seasonal_series(spark, tables_dir, as_of=ALERT_AS_OF):
    """The five metrics' points in as_of's weekday and quarter-hour."""
    return anomaly.seasonal_series(*_logs(spark, tables_dir), as_of_instant(as_of))


def iqr_fences(spark, tables_dir, as_of=ALERT_AS_OF):
    """Quartiles and fences per metric, weekday and quarter-hour."""
    return anomaly.iqr_fences(*_logs(spark, tables_dir), as_of_instant(as_of))


def median_deviation(spark, tables_dir, as_of=ALERT_AS_OF):
    """Each metric point's rolling median of seven weekly points and its deviation."""
    return anomaly.median_deviation(*_logs(spark, tables_dir), as_of_instant(as_of))


def _stored_counters(spark: SparkSession, table: str | None) -> DataFrame | None:
    return None if table is None else spark.table(table)


def classify_outliers(spark, tables_dir, as_of=ALERT_AS_OF, counters_table=None):
    """The verdict on each metric's point in as_of's quarter-hour; earlier ones can come from stored counters."""
    stored = _stored_counters(spark, counters_table)
    return counters.classify_outliers(*_logs(spark, tables_dir), as_of_instant(as_of), stored)


def alert_messages(spark, tables_dir, as_of=ALERT_AS_OF, link=DASHBOARD_LINK, outbox=None, counters_table=None):
    """The 15-minute alert run: one outbox message per flagged metric; returns the stored messages."""
    feed, messages = _logs(spark, tables_dir)
    outbox = outbox or f"{run_dir(spark, 'alerts')}/outbox"
    stored = _stored_counters(spark, counters_table)
    return jobs.alert_job(spark, feed, messages, as_of_instant(as_of), outbox, link, stored_counters=stored)


def alert_backtest(spark, tables_dir):
    """Every metric point judged as when its bucket had just closed."""
    return anomaly.alert_backtest(*_logs(spark, tables_dir))


def load_bucket_counters(spark, tables_dir, table=None):
    """Store the counters of every quarter-hour, in total and by segment; returns them.

    For logs stored in a database, its own counters are brought up to date with
    the deliveries that arrived since the last load.
    """
    if tables_dir.startswith(logs.CATALOG):
        stored = bucket_counters.update_counters(use_utc(spark), tables_dir.removeprefix(logs.CATALOG))
    else:
        stored = bucket_counters.store_counters(spark, *_logs(spark, tables_dir), table or day_tables.new_name("bucket_counters"))
    return stored.select(
        "bucket_start", "dimension", "dimension_value", "feed_rows", "likes", "views", "messages", "users"
    )


def alert_breakdown(spark, tables_dir, counters_table=None):
    """Which os, source, country or experiment group moved the metric, for every flagged point of all history."""
    stored = load_bucket_counters(spark, tables_dir) if counters_table is None else spark.table(counters_table)
    return counters.alert_breakdown(stored)


def alert_parameter_sweep(spark, tables_dir, grid=None):
    """Alert counts per detector parameter set and metric over the backtest."""
    return anomaly.alert_parameter_sweep(*_logs(spark, tables_dir), grid)


# Metric store ----------------------------------------------------------------------------


def metric_points_latest(spark, tables_dir, known_at=None, table=None):
    """Current value per point, stored as a table that later reports update in place."""
    points = _points(spark, tables_dir)
    latest = metric_store.latest_values(points, None if known_at is None else as_instant(known_at))
    table = table or f"{run_dir(spark, 'metric_points_latest')}/latest"
    latest = latest.withColumn("bucket_date", F.to_date("bucket_start"))
    tables.by_partition(latest, "bucket_date").write.mode("overwrite").partitionBy("bucket_date").parquet(table)
    return spark.read.schema(latest.schema).parquet(table).drop("bucket_date")


def metric_points_fences(spark, tables_dir):
    """Quartiles and fences per metric series, weekday and quarter-hour of the metric store."""
    return metric_store.metric_points_fences(_points(spark, tables_dir))


def metric_points_backtest(spark, tables_dir):
    """Every metric-store point judged against its series' weekly history."""
    return metric_store.metric_points_backtest(_points(spark, tables_dir))


def metric_points_alerts(spark, tables_dir, as_of=METRIC_ALERT_AS_OF, link=DASHBOARD_LINK, outbox=None):
    """Alert run over the metric store at as_of's last closed quarter-hour; returns the verdicts.

    Messages go to ``outbox``. Without one they go to a new folder, and a rerun
    has nothing to replace.
    """
    folder = run_dir(spark, "metric_points_alerts")
    return jobs.metric_points_alert_job(
        spark, _points(spark, tables_dir), as_of_instant(as_of), outbox or f"{folder}/outbox", f"{folder}/verdicts", link
    )


def metric_points_gaps(spark, tables_dir):
    """Runs of missing quarter-hours inside each metric series."""
    return metric_store.metric_points_gaps(_points(spark, tables_dir))


def metric_points_restated(spark, tables_dir):
    """Metric points whose value a later report changed."""
    return metric_store.metric_points_restated(_points(spark, tables_dir))


# Data quality ----------------------------------------------------------------------------


def clean_feed_actions(spark, tables_dir, quarantine=None):
    """Distinct valid feed rows; rejected rows go to a quarantine table."""
    feed = _feed(spark, tables_dir)
    quarantine = quarantine or f"{run_dir(spark, 'clean_feed_actions')}/quarantine"
    quality.feed_rejects(feed).write.mode("overwrite").parquet(quarantine)
    return quality.clean_feed_actions(feed)


def clean_message_actions(spark, tables_dir, quarantine=None):
    """Distinct message rows with a receiver; rejected rows go to a quarantine table."""
    _, messages = _logs(spark, tables_dir)
    quarantine = quarantine or f"{run_dir(spark, 'clean_message_actions')}/quarantine"
    quality.message_rejects(messages).write.mode("overwrite").parquet(quarantine)
    return quality.clean_message_actions(messages)


def log_quality_report(spark, tables_dir):
    """Daily rows, repeats, invalid rows and rows missing profile values of both logs."""
    return quality.log_quality_report(*_logs(spark, tables_dir))


def multi_profile_users(spark, tables_dir):
    """Users logged with more than one os or source on the same day."""
    return quality.multi_profile_users(*_logs(spark, tables_dir))


def engagement_table_audit(spark, tables_dir):
    """Per day of the engagement table: double loads, null values and dimension spreads."""
    use_utc(spark)
    return quality.engagement_table_audit(logs.engagement_daily(spark, tables_dir))


def as_of_instant(value) -> dt.datetime:
    return as_instant(value)


def feed_metrics_by_exp_group(spark, tables_dir):
    """Feed DAU, likes, views and CTR per day and A/B group."""
    return audience.feed_metrics_by_exp_group(_feed(spark, tables_dir))


def top_posts_daily(spark, tables_dir, top=10):
    """The ``top`` most viewed posts of each day."""
    return audience.top_posts_daily(_feed(spark, tables_dir), int(top))


def messenger_reach_daily(spark, tables_dir):
    """Per day: messages, distinct senders, receivers and pairs, and the share of messages to oneself."""
    _, messages = _logs(spark, tables_dir)
    return engagement.messenger_reach_daily(messages)


def retention_by_cohort(spark, tables_dir):
    """Share of each first-seen week and source cohort active 1, 7, 14 and 28 days after first seen."""
    return audience.retention_by_cohort(*_logs(spark, tables_dir))


def experiment_results(spark, tables_dir, first_day=None, last_day=None):
    """Differences in CTR, likes, views and messages per user between each pair of A/B groups, with their significance."""
    start = None if first_day is None else day_start(as_day(first_day))
    end = None if last_day is None else day_start(as_day(last_day) + dt.timedelta(days=1))
    return experiments.experiment_results(*[rows_within(log, start, end) for log in _logs(spark, tables_dir)])


def metric_points_forecast(spark, tables_dir, as_of=None):
    """Every metric series' expected value for each quarter-hour of the week from ``as_of`` (default: the store's last week)."""
    points = _points(spark, tables_dir)
    as_of = forecast.default_as_of(points) if as_of is None else as_of_instant(as_of)
    # An empty store has no last week, and no series to forecast at any time.
    return forecast.forecast_week(points, as_of or as_of_instant("1970-01-01"))


def load_event_logs(spark, tables_dir, database=None, delivery="whole"):
    """Store both logs in ``database`` (new by default) as one delivery each; returns what is stored per log and day."""
    feed, messages = _logs(spark, tables_dir)
    database = database or day_tables.new_name("events")
    event_logs.load_delivery(feed, database, "feed_actions", delivery)
    event_logs.load_delivery(messages, database, "message_actions", delivery)
    return event_logs.stored_log_days(spark, database)


def load_user_days(spark, tables_dir, first_day=None, last_day=None, target=None):
    """Store who was active per day and source (in a new table by default), replacing the given days; returns the table."""
    feed, messages = _logs(spark, tables_dir)
    target = target or day_tables.new_name("user_days")
    first_day = None if first_day is None else as_day(first_day)
    last_day = None if last_day is None else as_day(last_day)
    return user_days.load_user_days(spark, feed, messages, target, first_day, last_day)


def load_user_calendar(spark, tables_dir, first_day=None, last_day=None, target=None):
    """Store who was active on which days of each month, as bits (in a new table by default); returns the table."""
    first_day = None if first_day is None else as_day(first_day)
    last_day = None if last_day is None else as_day(last_day)
    stored = user_calendar.load_user_calendar(
        spark, *_logs(spark, tables_dir), target or day_tables.new_name("user_calendar"), first_day, last_day
    )
    return stored.select("month", "user_id", "source", "feed_days", "message_days")


def user_sessions(spark, tables_dir, gap_minutes=30):
    """Each user's sessions over both logs, with their views, likes and messages."""
    return journeys.user_sessions(*_logs(spark, tables_dir), int(gap_minutes))


def audience_flow(spark, tables_dir):
    """Per week, the feed users who are new, stayed, came back or were lost."""
    return journeys.audience_flow(_feed(spark, tables_dir))


def activation_funnel(spark, tables_dir):
    """Per first-seen week and source, how many new users view, like and message in their first seven days."""
    return journeys.activation_funnel(*_logs(spark, tables_dir))
