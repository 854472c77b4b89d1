"""Deliveries of the event logs: stored once, by day, whole, and read by day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedpulse.plans import event_logs, runs
from feedpulse.sources import day_tables, logs
from tests.test_cases import feed_rows
from tests.test_plans import plan_of


def rows(spark, *days):
    """One made-up view per given day of March 2026."""
    return feed_rows(spark, [(k, "view", f"2026-03-{day:02d}T10:00:00Z", 1, 30, "iOS", "ads") for k, day in enumerate(days)])


def stored_days(spark, database):
    return sorted(r.time.day for r in spark.table(f"{database}.feed_actions").collect())


def test_a_repeated_delivery_counts_once_and_late_rows_join_their_day(spark):
    database = day_tables.new_name("events")
    assert event_logs.load_delivery(rows(spark, 2, 3, 3), database, "feed_actions", "monday")
    assert not event_logs.load_delivery(rows(spark, 2, 3, 3), database, "feed_actions", "monday")
    assert event_logs.load_delivery(rows(spark, 3, 4), database, "feed_actions", "it's late")
    assert stored_days(spark, database) == [2, 3, 3, 3, 4]
    received = event_logs.loaded_deliveries(spark, database, "feed_actions").collect()
    assert sorted((r.delivery, r.event_date.day, r.rows) for r in received) == [("it's late", 3, 1), ("it's late", 4, 1), ("monday", 2, 1), ("monday", 3, 2)]


def test_a_stopped_delivery_is_stored_once_when_repeated(spark, monkeypatch):
    database = day_tables.new_name("events")
    replace = day_tables.replace_partitions

    def stop_at_the_record(df, table, *rest):
        if table.endswith("deliveries"):
            raise KeyboardInterrupt
        replace(df, table, *rest)

    monkeypatch.setattr(day_tables, "replace_partitions", stop_at_the_record)
    with pytest.raises(KeyboardInterrupt):
        event_logs.load_delivery(rows(spark, 2, 3), database, "feed_actions", "monday")
    monkeypatch.undo()
    assert event_logs.load_delivery(rows(spark, 2, 3), database, "feed_actions", "monday")
    assert stored_days(spark, database) == [2, 3]


def test_a_delivery_with_other_types_is_refused(spark):
    bad = rows(spark, 2).withColumn("age", F.col("age").cast("string"))
    with pytest.raises(logs.SchemaMismatch, match="age"):
        event_logs.load_delivery(bad, day_tables.new_name("events"), "feed_actions", "monday")


@pytest.mark.parametrize(
    "query, expected",
    [
        ("feed_daily_metrics", "(event_date#"),
        ("daily_active_users", "(event_date#"),
        ("dimension_summary", "(event_date#"),
        ("sticky_factor", "(event_date#"),
        ("user_first_seen", "(event_date#"),
        ("seasonal_series", "weekday(event_date#"),
    ],
)
def test_stored_logs_are_read_by_day(spark, stored, query, expected):
    scans = plan_of(getattr(runs, query)(spark, stored)).split("PartitionFilters: [")[1:]
    assert scans and all(expected in scan[: scan.index("PushedFilters")] for scan in scans)
