"""Groupings of single rows: their tasks grow in number with the logs, not in size, and rows are shuffled once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedpulse.functions import partitions
from feedpulse.operators import counters, journeys, quality
from feedpulse.sources import schemas
from feedpulse.streaming import jobs
from tests.test_cases import feed_rows
from tests.test_plans import plan_of

# Made-up rows: user 1 appears with two os values, one of them twice.
ROWS = [
    (1, "view", "2024-01-01T10:00:00Z", 1, 30, "iOS", "ads"),
    (1, "view", "2024-01-01T10:00:00Z", 1, 30, "iOS", "ads"),
    (1, "like", "2024-01-01T10:01:00Z", 1, 30, "Android", None),
    (2, "tap", "2024-01-01T10:02:00Z", 1, 30, None, "ads"),
]


@pytest.fixture
def both_logs(spark, monkeypatch):
    monkeypatch.setattr(partitions, "FEW_ROWS", 1)  # so that few rows go to several tasks
    return feed_rows(spark, ROWS), spark.createDataFrame([], schemas.MESSAGE_ACTIONS)


def before_first_shuffle(plan: str) -> str:
    return plan[plan.rindex("Exchange ") :]


@pytest.mark.parametrize("rows", [0, 1, 10**6, 10**8, 10**10])
def test_no_task_gets_more_than_its_share(rows):
    assert rows / partitions.partitions_for(rows) <= partitions.MOST_ROWS


def test_distinct_rows_are_not_collected_before_the_shuffle(both_logs):
    feed, _ = both_logs
    for df in (quality.clean_feed_actions(feed), quality.feed_rejects(feed)):
        assert "Aggregate" not in before_first_shuffle(plan_of(df))
    assert quality.clean_feed_actions(feed).count() == 2 and quality.feed_rejects(feed).count() == 1


def test_quality_report_does_not_collect_rows_before_the_shuffle(both_logs):
    found = quality.log_quality_report(*both_logs)
    assert "Aggregate" not in before_first_shuffle(plan_of(found))
    assert [tuple(r)[2:] for r in found.collect()] == [(4, 1, 1, 2)]


def test_profiles_of_a_day_are_counted_after_one_shuffle(both_logs):
    found = quality.multi_profile_users(*both_logs)
    plan = plan_of(found)
    assert plan.count("Exchange ") == 1 and "Aggregate" not in before_first_shuffle(plan)
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 2, 1)]


def test_user_days_are_found_after_one_shuffle(both_logs):
    found = journeys.user_days(*both_logs)
    plan = plan_of(found)
    assert plan.count("Exchange ") == 1 and "Aggregate" not in before_first_shuffle(plan)
    assert found.count() == 3


def test_segments_are_summed_before_they_are_shuffled(both_logs):
    """The rows of single users are shuffled once, before they are counted under each dimension."""
    found = counters.segment_counters(*both_logs)
    exchanges = [line for line in plan_of(found).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and ["user_id" in line for line in exchanges] == [False, True]
    by_os = {r.dimension_value: (r.feed_rows, r.users) for r in found.where("dimension = 'os'").collect()}
    assert by_os == {"iOS": (2, 1), "Android": (1, 1), None: (1, 1)}


def test_a_bucket_is_summed_in_few_tasks_however_many_there_are(spark, monkeypatch):
    """Made-up rows: 150 users in one quarter-hour; each task with some of them shuffles sums of its own."""
    monkeypatch.setattr(partitions, "FEW_ROWS", 1)
    rows, dealt = [(u, "view", "2024-01-01T10:00:00Z", 1, 30, "iOS", "ads") for u in range(150)], []
    monkeypatch.setattr(counters, "by_key", lambda df, *keys, **more: dealt.append(partitions.by_key(df, *keys, **more)) or dealt[0])
    found = counters.segment_counters(feed_rows(spark, rows), spark.createDataFrame([], schemas.MESSAGE_ACTIONS))
    assert [(r.views, r.users) for r in found.where("dimension = 'os'").collect()] == [(150, 150)]
    assert dealt[0].rdd.getNumPartitions() == partitions.UNBUFFERED
    assert 1 < dealt[0].select(F.spark_partition_id()).distinct().count() <= counters.USER_GROUPS


def test_stream_finds_distinct_rows_after_the_shuffle(spark, both_logs, tmp_path, monkeypatch):
    shuffled = []
    monkeypatch.setattr(quality, "by_key", lambda df, *keys: shuffled.append(keys) or partitions.by_key(df, *keys))
    both_logs[0].write.parquet(str(tmp_path / "feed_actions.parquet"))
    found = jobs.streaming_clean_feed_actions(spark, str(tmp_path), store=str(tmp_path / "store"))
    assert found.count() == 2 and shuffled == [quality.EVENT]
