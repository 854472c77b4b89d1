"""Streaming versions of the bucket metrics, daily users, engagement table, metric store,
feed cleaning and alerts.

Every query reads the logs as file streams in arrival order and runs with an
``availableNow`` trigger, so one call catches up with everything that has
landed and stops; scheduling the same call again continues from the
checkpoint. Every row counts however late it arrives. The queries hold no
streaming state: what earlier micro-batches contributed lies in stored tables,
written so that a replayed micro-batch replaces only its own rows.

Each entry point takes ``(spark, tables_dir)``: the logs are read from
``<tables_dir>/<name>*.parquet`` and the stored tables and checkpoints live in
``store`` (by default a new folder in the cluster's shared checkpoint folder).
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.operators import anomaly, engagement, quality
from feedpulse.operators.metric_store import latest_values, merge_latest
from feedpulse.plans.etl import to_table_schema
from feedpulse.session import run_dir, use_utc
from feedpulse.sources import schemas, tables
from feedpulse.streaming.store import (
    MOST_UNITS,
    batch_values,
    log_stream,
    read_table,
    replace_results,
    run_until_caught_up,
    update_days,
)


def _files(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def _store(spark: SparkSession, store: str | None, job: str) -> str:
    use_utc(spark)
    return (store or run_dir(spark, job)).rstrip("/")


def _start(stream: DataFrame, handler, checkpoint: str):
    return (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Bucket metrics -------------------------------------------------------------------------

BUCKET_METRICS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("bucket", T.TimestampType()),
        T.StructField("users", T.LongType()),
        T.StructField("feed_rows", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("messages", T.LongType()),
    ]
)


def metrics_long(metrics: DataFrame) -> DataFrame:
    """The stored bucket counters as (name, week_day, hour, minute, date, metric) rows."""
    return anomaly.counters_long(metrics.drop("day"))


def _bucket_metrics_of(facts: DataFrame) -> DataFrame:
    users = anomaly.sum_by_bucket_and_user(facts)
    return anomaly.bucket_counters(users).withColumn("day", F.to_date("bucket")).select(*BUCKET_METRICS.fieldNames())


def _merged_bucket_facts(facts: DataFrame) -> DataFrame:
    return anomaly.sum_by_bucket_and_user(facts).withColumn("day", F.to_date("bucket"))


def _bucket_batch(store: str, after, rows: DataFrame, batch_id: int) -> None:
    facts = _merged_bucket_facts(rows)
    touched = update_days(
        facts, f"{store}/bucket_users", f"{store}/bucket_metrics", "day", _bucket_metrics_of, _merged_bucket_facts, batch_id, "bucket"
    )
    if touched and after is not None:
        after(touched, batch_id)


def run_bucket_metrics(
    spark: SparkSession,
    feed_files: str,
    message_files: str,
    store: str,
    after=None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch the bucket counters up with the landed events; returns the five metrics in long form."""
    feed = log_stream(spark, feed_files, schemas.FEED_ACTIONS, max_files_per_trigger)
    messages = log_stream(spark, message_files, schemas.MESSAGE_ACTIONS, max_files_per_trigger)
    handler = functools.partial(_bucket_batch, store, after)
    run_until_caught_up(_start(anomaly.activity_rows(feed, messages), handler, f"{store}/_checkpoints/bucket_users"))
    return metrics_long(read_table(spark, f"{store}/bucket_metrics", BUCKET_METRICS))


def streaming_bucket_metrics(spark, tables_dir, store=None, max_files_per_trigger=None):
    """Keep the five quarter-hour metrics current from the event streams; returns them in long form."""
    store = _store(spark, store, "streaming_bucket_metrics")
    return run_bucket_metrics(
        spark,
        _files(tables_dir, "feed_actions"),
        _files(tables_dir, "message_actions"),
        store,
        max_files_per_trigger=max_files_per_trigger,
    )


# Alerts ---------------------------------------------------------------------------------


VERDICTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("date", T.TimestampType()),
        *[T.StructField(name, T.DoubleType()) for name in ("metric", "q1", "q3", "median", "med_diff")],
        T.StructField("severity", T.StringType()),
    ]
)


def read_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The current verdict on every stored point."""
    return read_table(spark, f"{store}/verdicts", VERDICTS)


def _rescore(spark: SparkSession, store: str, detector: anomaly.Detector, touched: list, batch_id: int) -> None:
    """Re-judge the points that the ``touched`` buckets bear on and store first-time flags in the outbox.

    A bucket bears on the points of its weekly slot, so only hours of the week
    with touched buckets are judged again. A flag is sent once per name, bucket
    and severity.

    A message about the newest bucket has ``still_filling`` set: its verdict may change as the bucket's other rows arrive.
    """
    points = metrics_long(read_table(spark, f"{store}/bucket_metrics", BUCKET_METRICS))
    week_hour = (F.col("week_day") * 24 + F.col("hour")).alias("week_hour")
    if len(touched) <= MOST_UNITS:
        hours = batch_values(points.where(F.col("date").isin(touched)).select(week_hour), "week_hour")
        judged = points.where(week_hour.isin(hours))
    else:
        judged = points
    verdicts = anomaly.backtest_of(judged, anomaly.SERIES, "date", "metric", detector)
    replace_results(verdicts.select(*VERDICTS.fieldNames(), week_hour), f"{store}/verdicts", "week_hour", batch_id)
    outbox = f"{store}/outbox"
    newest = points.agg(F.max("date")).first()[0]
    flagged = read_verdicts(spark, store).where(F.col("severity").isNotNull())
    if tables.exists(spark, outbox):
        # The schema is given: until something is flagged, the outbox holds no file to take it from.
        sent = spark.read.schema("name string, date timestamp, severity string, batch long").option("basePath", outbox)
        sent = sent.parquet(outbox).where(F.col("batch") != F.lit(batch_id))
        flagged = flagged.join(sent.select("name", "date", "severity"), ["name", "date", "severity"], "left_anti")
    messages = flagged.select(
        F.lit("streaming_alerts").alias("job"),
        "name",
        "date",
        "severity",
        "metric",
        "median",
        "med_diff",
        F.concat(
            F.lit("Metric "),
            F.col("name"),
            F.lit(": "),
            F.col("severity"),
            F.lit(" outlier at "),
            F.date_format("date", "yyyy-MM-dd HH:mm"),
            F.lit(" UTC, value "),
            F.coalesce(F.format_number("metric", 2), F.lit("n/a")),
        ).alias("text"),
        (F.col("date") == F.lit(newest)).alias("still_filling"),
        F.lit(batch_id).cast("long").alias("batch"),
    )
    messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(outbox)


def streaming_alerts(spark, tables_dir, store=None, max_files_per_trigger=None, detector=anomaly.DEFAULT):
    """Keep the metrics and every point's verdict current; first-time flags go to the outbox once."""
    store = _store(spark, store, "streaming_alerts")
    run_bucket_metrics(
        spark,
        _files(tables_dir, "feed_actions"),
        _files(tables_dir, "message_actions"),
        store,
        after=functools.partial(_rescore, spark, store, detector),
        max_files_per_trigger=max_files_per_trigger,
    )
    return read_verdicts(spark, store)


# Daily active users ---------------------------------------------------------------------

DAILY_USERS = T.StructType([T.StructField("date", T.DateType()), T.StructField("dau", T.LongType())])


def _daily_users_of(users: DataFrame) -> DataFrame:
    return users.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("dau"))


def _daily_users_batch(store: str, rows: DataFrame, batch_id: int) -> None:
    update_days(
        rows.distinct(), f"{store}/user_days", f"{store}/daily_active_users", "date", _daily_users_of, DataFrame.distinct, batch_id
    )


def streaming_daily_active_users(spark, tables_dir, store=None, max_files_per_trigger=None):
    """Keep daily distinct app users current from the event streams."""
    store = _store(spark, store, "streaming_daily_active_users")
    feed = log_stream(spark, _files(tables_dir, "feed_actions"), schemas.FEED_ACTIONS, max_files_per_trigger)
    messages = log_stream(spark, _files(tables_dir, "message_actions"), schemas.MESSAGE_ACTIONS, max_files_per_trigger)
    user_day = [F.to_date("time").alias("date"), "user_id"]
    users = feed.select(*user_day).unionByName(messages.select(*user_day))
    handler = functools.partial(_daily_users_batch, store)
    run_until_caught_up(_start(users, handler, f"{store}/_checkpoints/daily_active_users"))
    return read_table(spark, f"{store}/daily_active_users", DAILY_USERS)


# Engagement table -----------------------------------------------------------------------


def _engagement_of(facts: DataFrame) -> DataFrame:
    user_days = engagement.user_day_activity_from_facts(engagement.sum_facts(facts))
    return to_table_schema(engagement.dimension_summary_of(user_days))


def _engagement_batch(store: str, rows: DataFrame, batch_id: int) -> None:
    facts = engagement.sum_facts(rows)
    update_days(
        facts, f"{store}/engagement_facts", f"{store}/engagement_daily", "event_date", _engagement_of, engagement.sum_facts, batch_id
    )


def streaming_engagement_summary(spark, tables_dir, store=None, max_files_per_trigger=None):
    """Keep the engagement table by os, gender and age current, replacing each day that changes.

    Stored are additive facts per (day, user, profile) and per (day, sender,
    receiver) pair, not raw rows; a micro-batch recomputes its days from the
    facts of those days only.
    """
    store = _store(spark, store, "streaming_engagement_summary")
    feed = log_stream(spark, _files(tables_dir, "feed_actions"), schemas.FEED_ACTIONS, max_files_per_trigger)
    messages = log_stream(spark, _files(tables_dir, "message_actions"), schemas.MESSAGE_ACTIONS, max_files_per_trigger)
    handler = functools.partial(_engagement_batch, store)
    run_until_caught_up(_start(engagement.activity_rows(feed, messages), handler, f"{store}/_checkpoints/engagement"))
    return read_table(spark, f"{store}/engagement_daily", schemas.ENGAGEMENT_DAILY)


# Metric store ---------------------------------------------------------------------------

LATEST_POINTS = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("reports", T.LongType()),
        T.StructField("bucket_date", T.DateType()),
    ]
)


def _with_date(points: DataFrame) -> DataFrame:
    return points.withColumn("bucket_date", F.to_date("bucket_start"))


def _merged_points(facts: DataFrame) -> DataFrame:
    return _with_date(merge_latest(facts))


def _latest_batch(store: str, rows: DataFrame, batch_id: int) -> None:
    update_days(
        _with_date(latest_values(rows)),
        f"{store}/metric_point_reports",
        f"{store}/metric_points_latest",
        "bucket_date",
        _merged_points,
        _merged_points,
        batch_id,
    )


def streaming_metric_points_latest(spark, tables_dir, store=None, max_files_per_trigger=None):
    """Upsert reports into a table of each point's current value; an older report never wins."""
    store = _store(spark, store, "streaming_metric_points_latest")
    points = log_stream(spark, _files(tables_dir, "metric_points"), schemas.METRIC_POINTS, max_files_per_trigger)
    handler = functools.partial(_latest_batch, store)
    run_until_caught_up(_start(points, handler, f"{store}/_checkpoints/metric_points_latest"))
    return read_table(spark, f"{store}/metric_points_latest", LATEST_POINTS).drop("bucket_date")


# Feed cleaning --------------------------------------------------------------------------


def _clean_batch(spark: SparkSession, store: str, rows: DataFrame, batch_id: int) -> None:
    """Store each valid row not stored before; quarantine rejected rows with their reason.

    The stored clean table is the memory of rows already seen: copies share
    their time, so only the touched days are read for the anti-join. Outputs
    are written per batch, so a replayed batch replaces its own rows. The
    micro-batch is read again rather than cached: re-reading the landed files
    costs less than materialising the rows.
    """
    clean_table = f"{store}/clean_feed_actions"
    quarantine = f"{store}/quarantine"
    columns = schemas.FEED_ACTIONS.fieldNames()
    batch = rows
    batch.where(~quality.feed_row_valid()).withColumn("reason", F.lit("bad_action")).withColumn(
        "batch", F.lit(batch_id).cast("long")
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine)
    valid_rows = batch.where(quality.feed_row_valid())
    days = batch_values(valid_rows.select(F.to_date("time").alias("event_date")), "event_date")
    if not days:
        return
    valid = quality.clean_feed_actions(batch).withColumn("event_date", F.to_date("time"))
    if tables.exists(spark, clean_table):
        seen = (
            spark.read.option("basePath", clean_table)
            .parquet(clean_table)
            .where(F.col("event_date").isin(days) & (F.col("batch") != F.lit(batch_id)))
            .select(*columns)
        )
        same = functools.reduce(lambda a, b: a & b, [valid[c].eqNullSafe(seen[c]) for c in columns])
        valid = valid.join(seen, same, "left_anti")
    tables.by_partition(valid.withColumn("batch", F.lit(batch_id).cast("long")), "event_date").write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch").parquet(clean_table)


def streaming_clean_feed_actions(spark, tables_dir, store=None, max_files_per_trigger=None):
    """Keep a deduplicated table of valid feed rows; rejected rows go to a quarantine table."""
    store = _store(spark, store, "streaming_clean_feed_actions")
    feed = log_stream(spark, _files(tables_dir, "feed_actions"), schemas.FEED_ACTIONS, max_files_per_trigger)
    handler = functools.partial(_clean_batch, spark, store)
    run_until_caught_up(_start(feed, handler, f"{store}/_checkpoints/clean_feed_actions"))
    clean_table = f"{store}/clean_feed_actions"
    if not tables.exists(spark, clean_table):
        return tables.empty_frame(spark, schemas.FEED_ACTIONS)
    return spark.read.option("basePath", clean_table).parquet(clean_table).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.FEED_ACTIONS.fields]
    )
