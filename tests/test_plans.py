"""Physical plans: filters reach the scan, columns are pruned, no Python or cartesian steps."""

from __future__ import annotations

import datetime as dt

import pytest

from feedpulse.functions.time import may_be_in_weekly_slot
from feedpulse.plans import runs

BATCH_QUERIES = [
    name
    for name in dir(runs)
    if not name.startswith("_")
    and callable(getattr(runs, name))
    and getattr(getattr(runs, name), "__module__", "") == runs.__name__
    and name
    not in {
        "as_of_instant",
        "load_dimension_summary",
        "engagement_backfill",
        "user_first_seen_merge",
        "feed_report",
        "app_report",
        "alert_messages",
        "metric_points_alerts",
        "metric_points_latest",
        "clean_feed_actions",
        "clean_message_actions",
    }
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_is_pushed_into_the_scan(spark, sf01):
    plan = plan_of(runs.feed_daily_metrics(spark, sf01))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "LessThan(time," in plan
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp>" in plan


def test_load_reads_only_needed_columns(spark, sf01):
    plan = plan_of(runs.dimension_summary(spark, sf01))
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp,gender:int,age:int,os:string>" in plan
    assert "ReadSchema: struct<user_id:bigint,receiver_id:bigint,time:timestamp>" in plan


def test_alert_slot_filter_runs_below_the_aggregate(spark, sf01):
    df = runs.seasonal_series(spark, sf01)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    first_aggregate = optimized.find("Aggregate")
    assert first_aggregate >= 0
    assert "weekday" in optimized[first_aggregate:]


def test_weekly_slot_times_are_pushed_into_the_scans(spark, sf01):
    plan = plan_of(runs.seasonal_series(spark, sf01))
    assert plan.count("PushedFilters: [") == 2
    for scan in plan.split("PushedFilters: [")[1:]:
        assert "Or(" in scan[:200]


def test_weekly_slot_times_keep_old_rows(spark):
    """Rows older than the listed weeks pass on to the test of their weekday and time of day."""
    bucket = dt.datetime(2026, 5, 25, 10, tzinfo=dt.timezone.utc)
    minutes = [0, 14, 15, -1, -7 * 24 * 60, -7 * 24 * 60 + 15, -20 * 7 * 24 * 60]
    rows = spark.createDataFrame([(bucket + dt.timedelta(minutes=m), m) for m in minutes], "time timestamp, m int")
    kept = [r.m for r in rows.where(may_be_in_weekly_slot("time", bucket, weeks=10)).collect()]
    assert kept == [0, 14, -7 * 24 * 60, -20 * 7 * 24 * 60]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian_steps(spark, sf01, name):
    plan = plan_of(getattr(runs, name)(spark, sf01))
    for step in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert step not in plan
