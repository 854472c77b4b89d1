"""Stored quarter-hour counters: kept current by delivery, used by alerts, split into segments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import counters
from feedpulse.plans import bucket_counters, event_logs, runs
from feedpulse.sources import day_tables, logs, schemas
from tests.conftest import canon_rows
from tests.test_cases import feed_rows
from tests.test_plans import plan_of


def test_counters_do_not_depend_on_how_the_logs_were_delivered(spark, sf01, monkeypatch):
    feed, messages = (read(spark, sf01).where("time < '2026-03-09'") for read in (logs.feed_actions, logs.message_actions))
    database, part = day_tables.new_name("events"), F.abs(F.hash("time")) % 3
    event_logs.load_delivery(feed.where(part > 0), database, "feed_actions", "first")
    event_logs.load_delivery(messages, database, "message_actions", "first")
    bucket_counters.update_counters(spark, database)
    event_logs.load_delivery(feed.where(part == 0), database, "feed_actions", "late")
    replace = day_tables.replace_partitions

    def stop_at_the_record(df, table, *rest):
        if table.endswith("counted_deliveries"):
            raise KeyboardInterrupt
        replace(df, table, *rest)

    monkeypatch.setattr(day_tables, "replace_partitions", stop_at_the_record)
    with pytest.raises(KeyboardInterrupt):
        bucket_counters.update_counters(spark, database)
    monkeypatch.undo()
    stored = runs.load_bucket_counters(spark, f"catalog:{database}")
    again = runs.load_bucket_counters(spark, f"catalog:{database}")
    whole = canon_rows(counters.segment_counters(feed, messages).select(*stored.columns).collect())
    assert canon_rows(stored.collect()) == whole == canon_rows(again.collect())


@pytest.mark.parametrize("as_of", [runs.ALERT_AS_OF, "2026-05-10T00:00:01+00:00", "2026-03-02T00:10:00+00:00"])
def test_alerts_from_counters_read_only_the_current_day_of_the_logs(spark, stored, as_of):
    runs.load_bucket_counters(spark, stored)
    table = f"{stored.removeprefix('catalog:')}.bucket_counters"
    found = runs.classify_outliers(spark, stored, as_of, table)
    scans = [s for s in plan_of(found).split("FileScan parquet ")[1:] if "_actions[" in s[:200]]
    assert canon_rows(found.collect()) == canon_rows(runs.classify_outliers(spark, stored, as_of).collect())
    day = as_of[:10]
    assert len(scans) == 2 and all(f">= {day})" in s and f"<= {day})" in s for s in scans)


def test_segments_of_a_flagged_point_add_up_to_its_metric(spark, sf01):
    broken = runs.alert_breakdown(spark, sf01).where("name NOT IN ('dau', 'ctr')")
    sums = broken.groupBy("name", "date", "dimension").agg(F.sum("segment_metric").alias("total"))
    points = runs.alert_backtest(spark, sf01).where("severity IS NOT NULL").select("name", "date", "metric")
    joined = sums.join(points, ["name", "date"])
    assert joined.count() > 0 and joined.where("total <> metric").count() == 0


def test_breakdown_of_one_spike(spark):
    """Eight made-up Mondays with two views on iOS; on the last one, Android adds ten."""
    weeks = ["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22", "2024-01-29", "2024-02-05", "2024-02-12", "2024-02-19"]
    rows = [(u, "view", f"{day}T10:0{u}:00Z", 1, 30, "iOS", "ads") for day in weeks for u in (1, 2)]
    rows += [(u, "view", f"{weeks[-1]}T10:05:00Z", 1, 30, "Android", "ads") for u in range(10)]
    found = counters.alert_breakdown(counters.segment_counters(feed_rows(spark, rows), spark.createDataFrame([], schemas.MESSAGE_ACTIONS)))
    by_os = found.where("name = 'views count' AND dimension = 'os'").collect()
    assert sorted((r.dimension_value, r.segment_metric, r.segment_median, r.change) for r in by_os) == [
        ("Android", 10.0, 0.0, 10.0),
        ("iOS", 2.0, 2.0, 0.0),
    ]
