"""Job sinks: the outbox is keyed by job and run, and reruns replace their messages."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import anomaly
from feedpulse.plans import jobs, runs
from feedpulse.sources import logs, tables


def test_feed_report_rerun_replaces_its_message(spark, sf01, tmp_path):
    outbox, charts = str(tmp_path / "outbox"), str(tmp_path / "charts")
    feed = logs.feed_actions(spark, sf01)
    as_of = runs.as_of_instant(runs.REPORT_AS_OF)
    jobs.feed_report_job(spark, feed, as_of, outbox, charts)
    jobs.feed_report_job(spark, feed, as_of, outbox, charts)
    other = as_of + dt.timedelta(days=1)
    jobs.feed_report_job(spark, feed, other, outbox, charts)
    stored = tables.read_outbox(spark, outbox)
    assert stored.count() == 2
    assert stored.select("run").distinct().count() == 2
    assert spark.read.parquet(f"{charts}/job=feed_report").count() == 2 * 32


def test_alert_run_writes_nothing_when_nothing_is_flagged(spark, sf01, tmp_path):
    feed, messages = logs.feed_actions(spark, sf01), logs.message_actions(spark, sf01)
    as_of = runs.as_of_instant(runs.ALERT_AS_OF)
    never = anomaly.Detector(inner=1e9, outer=1e9)
    sent = jobs.alert_job(spark, feed, messages, as_of, str(tmp_path / "outbox"), "link", never)
    assert sent.count() == 0
    flagged = jobs.alert_job(spark, feed, messages, as_of, str(tmp_path / "outbox"), "link")
    assert flagged.count() == runs.classify_outliers(spark, sf01).where("severity IS NOT NULL").count()


def test_metric_store_alerts_send_one_message_per_flagged_series(spark, sf01, tmp_path):
    points = logs.metric_points(spark, sf01)
    as_of = runs.as_of_instant("2026-05-25T10:10:00+00:00")
    verdicts = jobs.metric_points_alert_job(
        spark, points, as_of, str(tmp_path / "outbox"), str(tmp_path / "verdicts"), "link"
    )
    flagged = verdicts.where("severity IS NOT NULL").count()
    assert spark.read.parquet(str(tmp_path / "outbox")).count() == flagged
