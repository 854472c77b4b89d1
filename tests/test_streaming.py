"""Streaming jobs end in the same state as the batch definitions.

The logs are landed as several files in their stored (arrival) order and read
one file per micro-batch; half of them are processed, the job stops, the rest
lands and the job resumes from its checkpoint.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedpulse.operators import sql
from feedpulse.streaming import jobs
from feedpulse.streaming import store as streaming_store
from tests.conftest import assert_same

WHOLE = {"as_of": "9999-01-01 00:00:00", "known_at": "9999-01-01 00:00:00"}

CASES = [
    ("streaming_bucket_metrics", "bucket_metrics_all"),
    ("streaming_daily_active_users", "daily_active_users_all_days"),
    ("streaming_engagement_summary", "dimension_summary_all_days"),
    ("streaming_metric_points_latest", "metric_points_latest"),
    ("streaming_clean_feed_actions", "clean_feed_actions"),
    ("streaming_alerts", "alert_backtest"),
]
LOGS = ("feed_actions", "message_actions", "metric_points")


def land(source_dir: str, landing: str, parts: int, upto: int) -> None:
    """Copy the first ``upto`` of ``parts`` arrival-order slices of each log into ``landing``."""
    os.makedirs(landing, exist_ok=True)
    for name in LOGS:
        table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
        size = -(-table.num_rows // parts)
        for i in range(upto):
            path = os.path.join(landing, f"{name}-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * size, size), path)


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch_with_restart(spark, odd, tmp_path, job, sql_name):
    landing = str(tmp_path / "landing")
    store = str(tmp_path / "store")
    land(odd, landing, parts=4, upto=2)
    getattr(jobs, job)(spark, landing, store=store, max_files_per_trigger=1)
    land(odd, landing, parts=4, upto=4)
    result = getattr(jobs, job)(spark, landing, store=store, max_files_per_trigger=1)
    assert_same(result, sql.render(sql_name, **WHOLE), odd)


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[0] for c in CASES])
def test_stream_over_stored_tables(spark, sf01, tmp_path, job, sql_name):
    result = getattr(jobs, job)(spark, sf01, store=str(tmp_path / "store"))
    assert_same(result, sql.render(sql_name, **WHOLE), sf01)


def test_rerun_without_new_files_changes_nothing(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    store = str(tmp_path / "store")
    land(odd, landing, parts=3, upto=3)
    first = jobs.streaming_daily_active_users(spark, landing, store=store, max_files_per_trigger=2).collect()
    again = jobs.streaming_daily_active_users(spark, landing, store=store).collect()
    assert sorted(first) == sorted(again)


def test_clean_stream_quarantines_rejected_rows(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    jobs.streaming_clean_feed_actions(spark, odd, store=store)
    rejected = spark.read.parquet(f"{store}/quarantine")
    assert rejected.count() > 0
    assert {r[0] for r in rejected.select("reason").distinct().collect()} == {"bad_action"}
    assert rejected.where("action IN ('view', 'like')").count() == 0


def test_alert_stream_sends_each_flag_once(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    store = str(tmp_path / "store")
    land(odd, landing, parts=3, upto=3)
    jobs.streaming_alerts(spark, landing, store=store, max_files_per_trigger=1)
    outbox = spark.read.parquet(f"{store}/outbox")
    keys = outbox.groupBy("name", "date", "severity").count()
    assert keys.where("count > 1").count() == 0
    flagged = jobs.read_verdicts(spark, store).where("severity IS NOT NULL")
    assert flagged.join(outbox, ["name", "date", "severity"], "left_anti").count() == 0


RESULT_TABLES = {
    "streaming_bucket_metrics": "bucket_metrics",
    "streaming_daily_active_users": "daily_active_users",
    "streaming_engagement_summary": "engagement_daily",
    "streaming_metric_points_latest": "metric_points_latest",
    "streaming_alerts": "bucket_metrics",
}


@pytest.mark.parametrize("job,sql_name", [c for c in CASES if c[0] in RESULT_TABLES], ids=list(RESULT_TABLES))
def test_replay_after_a_stop_between_delete_and_write(spark, odd, tmp_path, job, sql_name):
    """The last micro-batch is replayed after a day of results, which also holds earlier batches' rows, was lost."""
    landing = str(tmp_path / "landing")
    store = tmp_path / "store"
    land(odd, landing, parts=2, upto=2)
    getattr(jobs, job)(spark, landing, store=str(store), max_files_per_trigger=1)
    commits = next((store / "_checkpoints").glob("*/commits"))
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    assert last > 0
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)
    results = {RESULT_TABLES[job], "verdicts", "outbox"}
    facts = next(p for p in store.glob(f"*/*/batch={last}") if p.parts[-3] not in results)
    lost_day = store / RESULT_TABLES[job] / facts.parent.name
    assert lost_day.exists()
    shutil.rmtree(lost_day)
    shutil.rmtree(facts)
    result = getattr(jobs, job)(spark, landing, store=str(store), max_files_per_trigger=1)
    assert_same(result, sql.render(sql_name, **WHOLE), odd)


@pytest.mark.parametrize("job,sql_name", [c for c in CASES if c[0] in RESULT_TABLES], ids=list(RESULT_TABLES))
def test_merged_parts_keep_the_results(spark, odd, tmp_path, monkeypatch, job, sql_name):
    monkeypatch.setattr(streaming_store, "MERGE_AFTER", 2)
    store = tmp_path / "store"
    land(odd, str(tmp_path / "landing"), parts=4, upto=4)
    result = getattr(jobs, job)(spark, str(tmp_path / "landing"), store=str(store), max_files_per_trigger=2)
    assert list(store.glob("*/*/batch=upto-*"))
    assert_same(result, sql.render(sql_name, **WHOLE), odd)


def test_a_batch_recomputes_only_the_buckets_it_touches(spark, tmp_path):
    counted = []

    def summarise(facts):
        counted.append(sorted(r.unit for r in facts.select("unit").distinct().collect()))
        return facts.groupBy("day", "unit").agg(F.sum("n").alias("n"))

    for batch, rows in enumerate([[(1, 1, 1), (1, 2, 1), (2, 5, 1)], [(1, 2, 4)], [(1, 3, 9)]]):
        facts = spark.createDataFrame(rows, "day int, unit int, n long")
        paths = f"{tmp_path}/facts", f"{tmp_path}/results"
        streaming_store.update_days(facts, *paths, "day", summarise, summarise, batch, "unit")
    found = streaming_store.read_table(spark, paths[1], facts.schema).collect()
    assert counted == [[1, 2, 5], [2], [3]]
    assert sorted(map(tuple, found)) == [(1, 1, 1), (1, 2, 5), (1, 3, 9), (2, 5, 1)]
