"""Hand-made cases for the metric definitions, the detector and the engagement load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.numeric import rounded_ratio
from feedpulse.functions.time import as_instant
from feedpulse.operators import anomaly, audience, engagement
from feedpulse.plans import etl, runs
from feedpulse.sources import day_tables, schemas, tables

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    return as_instant(text)


def feed_rows(spark, rows):
    """Feed rows from (user_id, action, time, gender, age, os, source)."""
    full = [
        (u, 1, a, at(t), g, age, "Nowhere", "Town", os_, src, 0) for (u, a, t, g, age, os_, src) in rows
    ]
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def message_rows(spark, rows):
    """Message rows from (sender, receiver, time, source)."""
    full = [(s, r, at(t), src, 1, 30, "Nowhere", "Town", "iOS", 0) for (s, r, t, src) in rows]
    return spark.createDataFrame(full, schemas.MESSAGE_ACTIONS)


@pytest.fixture()
def one_day(spark):
    day = "2024-01-29T"
    feed = feed_rows(
        spark,
        [
            (1, "view", day + "08:00", 1, 20, "iOS", "ads"),
            (1, "view", day + "09:00", 1, 20, "iOS", "ads"),
            (1, "like", day + "09:01", 1, 20, "iOS", "ads"),
            (2, "view", day + "10:00", 0, 30, "Android", "organic"),
            (3, "view", day + "11:00", 0, 20, "iOS", "organic"),
        ],
    )
    messages = message_rows(
        spark,
        [
            (1, 2, day + "12:00", "ads"),
            (1, 2, day + "12:05", "ads"),
            (1, 3, day + "12:10", "ads"),
            (2, 1, day + "13:00", "organic"),
            (4, 1, day + "14:00", "organic"),
        ],
    )
    return feed, messages, at("2024-01-30T13:00")


def test_engagement_summary_of_one_day(one_day):
    feed, messages, as_of = one_day
    got = {
        (r.dimension, r.dimension_value): tuple(r[c] for c in schemas.ENGAGEMENT_COUNTERS)
        for r in engagement.dimension_summary(feed, messages, as_of).collect()
    }
    # views, likes, messages_received, messages_sent, users_received, users_sent
    assert got == {
        ("os", "iOS"): (3, 1, 2, 3, 2, 2),
        ("os", "Android"): (1, 0, 2, 1, 1, 1),
        ("gender", "male"): (2, 1, 2, 3, 2, 2),
        ("gender", "female"): (2, 0, 2, 1, 1, 1),
        ("age", "20"): (3, 1, 2, 3, 2, 2),
        ("age", "30"): (1, 0, 2, 1, 1, 1),
    }


def test_receivers_only_and_non_feed_users_are_left_out(one_day):
    feed, messages, as_of = one_day
    users = {r.user_id for r in engagement.user_day_activity(feed, messages, as_of).collect()}
    assert users == {1, 2, 3}
    senders = {r.user_id: r for r in engagement.user_message_activity(messages, as_of).collect()}
    assert set(senders) == {1, 2, 4}
    assert senders[4].messages_received == 0 and senders[1].messages_received == 2


def test_two_profiles_in_a_day_repeat_the_message_counters(spark):
    feed = feed_rows(
        spark,
        [
            (5, "view", "2024-01-29T08:00", 1, 25, "iOS", "ads"),
            (5, "like", "2024-01-29T09:00", 1, 25, "Android", "ads"),
        ],
    )
    messages = message_rows(spark, [(5, 6, "2024-01-29T10:00", "ads")])
    rows = engagement.user_day_activity(feed, messages, at("2024-01-30T13:00")).collect()
    assert sorted(r.os for r in rows) == ["Android", "iOS"]
    assert all(r.messages_sent == 1 and r.users_sent == 1 for r in rows)
    by_gender = engagement.engagement_by_gender(feed, messages, at("2024-01-30T13:00")).collect()
    assert by_gender[0].messages_sent == 2


def test_null_os_and_age_are_left_out_and_null_gender_is_female(spark):
    feed = feed_rows(spark, [(9, "view", "2024-01-29T08:00", None, None, None, None)])
    messages = message_rows(spark, [])
    out = engagement.dimension_summary(feed, messages, at("2024-01-30T00:30")).collect()
    assert [(r.dimension, r.dimension_value, r.views) for r in out] == [("gender", "female", 1)]


DETECTOR_CASES = [
    ([10, 12, 11, 13, 12, 11, 40], 11, 12.5, 12, "probable"),
    ([10, 12, 11, 13, 12, 11, 2], 10.5, 12, 11, "probable"),
    ([10, 12, 11, 13, 12, 11, 17], 11, 12.5, 12, None),
    ([10, 12, 11, 13, 12, 11, 18], 11, 12.5, 12, "probable"),
    ([8, 10, 12, 14, 16, 10, 24], 10, 15, 12, "possible"),
    ([8, 10, 12, 14, 16, 10, 30], 10, 15, 12, "probable"),
    ([0, 0, 0, 0, 0, 0, 3], 0, 0, 0, "probable"),
    ([0, 0, 0, 0, 0, 0, 0], 0, 0, 0, None),
    ([10, 12, 11, 13, 12, 99], 11.25, 12.75, None, None),
]


@pytest.mark.parametrize("values,q1,q3,median,verdict", DETECTOR_CASES)
def test_detector_on_one_slot(spark, values, q1, q3, median, verdict):
    start = dt.datetime(2024, 1, 1, 10, 0, tzinfo=UTC)
    rows = [("views count", 1, 10, 0, start + dt.timedelta(weeks=i), float(v)) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "name string, week_day int, hour int, minute int, date timestamp, metric double")
    current = start + dt.timedelta(weeks=len(values) - 1)
    (row,) = anomaly.judge_current(series, current).collect()
    assert (row.q1, row.q3, row.median, row.severity) == (q1, q3, median, verdict)


def test_no_row_when_current_bucket_is_empty(spark):
    feed = feed_rows(spark, [(1, "view", "2024-01-01T10:01", 1, 20, "iOS", "ads")])
    messages = message_rows(spark, [])
    assert anomaly.classify_outliers(feed, messages, at("2024-01-08T10:10")).count() == 0


def test_ctr_without_views_is_null_and_skipped_by_quartiles(spark):
    feed = feed_rows(
        spark,
        [
            (1, "like", "2024-01-01T10:01", 1, 20, "iOS", "ads"),
            (1, "view", "2024-01-08T10:01", 1, 20, "iOS", "ads"),
        ],
    )
    points = anomaly.bucket_metrics_all(feed, message_rows(spark, []), at("2024-02-01T00:00"))
    ctr = {r.date.day: r.metric for r in points.where("name = 'ctr'").collect()}
    assert ctr == {1: None, 8: 0.0}
    fences = anomaly.iqr_fences_of(points.where("name = 'ctr'")).collect()
    assert [(r.q1, r.q3) for r in fences] == [(0.0, 0.0)]


def test_latest_dau_row_is_in_january_early_in_the_year(spark):
    feed = feed_rows(
        spark,
        [
            (1, "view", "2023-12-28T10:00", 1, 20, "iOS", "ads"),
            (2, "view", "2024-01-01T10:00", 1, 20, "iOS", "ads"),
        ],
    )
    change = audience.period_change(feed, message_rows(spark, []), at("2024-01-02T11:00"))
    dau = change.where("metric = 'dau'").first()
    assert dau.period == dt.date(2024, 1, 1) and dau.previous == 1


def test_weekly_range_starts_fourteen_days_back_on_a_monday(spark):
    feed = feed_rows(
        spark,
        [
            (1, "view", "2024-01-14T10:00", 1, 20, "iOS", "ads"),
            (2, "view", "2024-01-15T10:00", 1, 20, "iOS", "ads"),
        ],
    )
    weeks = audience.weekly_active_users(feed, at("2024-01-29T11:00")).collect()
    assert [(r.week, r.wau) for r in weeks] == [(dt.date(2024, 1, 15), 1)]


def test_previous_row_is_taken_across_a_gap_and_null_for_one_row(spark):
    series = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), 4), ("a", dt.date(2024, 3, 1), 6), ("b", dt.date(2024, 1, 1), 5)],
        "metric string, period date, value bigint",
    )
    out = {r.metric: r for r in audience.period_change_of(series).collect()}
    assert (out["a"].previous, out["a"].change) == (4, 0.5)
    assert (out["b"].previous, out["b"].change) == (None, None)


def test_user_with_two_sources_is_new_under_each(spark):
    feed = feed_rows(
        spark,
        [
            (1, "view", "2024-01-22T10:00", 1, 20, "iOS", "ads"),
            (1, "view", "2024-01-23T10:00", 1, 20, "iOS", "organic"),
        ],
    )
    rows = audience.new_users_by_source(feed, message_rows(spark, []), at("2024-01-30T11:00")).collect()
    assert sorted((r.source, r.cnt) for r in rows) == [("ads", 1), ("organic", 1)]


def test_stickiness_of_one_in_eight_rounds_half_to_even(spark):
    rows = [(u, "view", "2024-01-20T10:00", 1, 20, "iOS", "ads") for u in range(1, 9)]
    rows.append((1, "view", "2024-01-29T10:00", 1, 20, "iOS", "ads"))
    out = {r.date: r.sticky_factor for r in audience.sticky_factor(feed_rows(spark, rows), at("2024-01-30T11:00")).collect()}
    assert out[dt.date(2024, 1, 29)] == 0.12


def test_shares_cover_every_active_user(spark, sf01):
    from feedpulse.plans import runs

    bad = runs.feature_share(spark, sf01).where(
        (F.col("feed_share") + F.col("message_share") < 1) | (F.col("feed_share") <= 0) | (F.col("message_share") > 1)
    )
    assert bad.count() == 0


def store_engagement(rows, target):
    day_tables.create_table(rows.sparkSession, target, rows.schema)
    day_tables.replace_days(rows, target)


def test_load_replaces_one_day_and_is_repeatable(spark, one_day):
    feed, messages, as_of = one_day
    target = day_tables.new_name("engagement")
    old = spark.createDataFrame(
        [
            (dt.date(2024, 1, 28), "os", "iOS", 1, 1, 1, 1, 1, 1),
            (dt.date(2024, 1, 28), "os", "iOS", 1, 1, 1, 1, 1, 1),
            (dt.date(2024, 1, 29), "os", "stale", 9, 9, 9, 9, 9, 9),
        ],
        schemas.ENGAGEMENT_DAILY,
    )
    store_engagement(old, target)
    once = etl.load_dimension_summary(spark, feed, messages, target, as_of).collect()
    twice = etl.load_dimension_summary(spark, feed, messages, target, as_of).collect()
    assert sorted(once) == sorted(twice)
    assert sum(1 for r in twice if r.event_date == dt.date(2024, 1, 28)) == 2
    day = [r for r in twice if r.event_date == dt.date(2024, 1, 29)]
    assert len(day) == 6 and all(r.dimension_value != "stale" for r in day)


def test_loading_an_empty_day_clears_it(spark, one_day):
    feed, messages, _ = one_day
    target = day_tables.new_name("engagement")
    old = spark.createDataFrame([(dt.date(2024, 2, 4), "os", "iOS", 1, 1, 1, 1, 1, 1)], schemas.ENGAGEMENT_DAILY)
    store_engagement(old, target)
    out = etl.load_dimension_summary(spark, feed, messages, target, at("2024-02-05T13:00")).collect()
    assert out == []


def test_backfill_resumes_within_a_run_and_picks_up_late_rows_in_the_next(spark, one_day, monkeypatch):
    feed, messages, _ = one_day
    target, span = day_tables.new_name("engagement"), (dt.date(2024, 1, 22), dt.date(2024, 2, 4))
    touch = tables.touch

    def stop_after_first_chunk(session, path):
        touch(session, path)
        raise KeyboardInterrupt

    monkeypatch.setattr(tables, "touch", stop_after_first_chunk)
    with pytest.raises(KeyboardInterrupt):
        etl.engagement_backfill(spark, feed, messages, target, *span, days_per_job=7)
    monkeypatch.setattr(tables, "touch", touch)
    first = etl.engagement_backfill(spark, feed, messages, target, *span, days_per_job=7)
    views = first.agg({"views": "sum"}).first()[0]
    names = tables.list_names(spark, f"{day_tables.location_of(spark, target)}/_backfill/2024-01-22_2024-02-04/run_0")
    assert sorted(n for n in names if n[0] != ".") == ["2024-01-22_2024-01-28", "2024-01-29_2024-02-04"]
    again = etl.engagement_backfill(spark, feed.unionAll(feed), messages, target, *span, days_per_job=7)
    assert views > 0 and again.agg({"views": "sum"}).first()[0] == 2 * views


def test_a_failed_load_leaves_the_old_day(spark, one_day):
    feed, messages, _ = one_day
    target, as_of = day_tables.new_name("engagement"), dt.datetime(2024, 1, 30, 13, tzinfo=dt.timezone.utc)
    before = etl.load_dimension_summary(spark, feed, messages, target, as_of).collect()
    broken = feed.withColumn("action", F.when(F.col("user_id").isNotNull(), F.raise_error(F.lit("lost"))).otherwise(F.col("action")))
    with pytest.raises(Exception, match="lost"):
        etl.load_dimension_summary(spark, broken, messages, target, as_of)
    assert before and sorted(etl.read_engagement(spark, target).collect()) == sorted(before)


def test_a_load_stopped_before_its_last_step_leaves_the_old_day(spark, one_day, monkeypatch):
    feed, messages, as_of = one_day
    target = day_tables.new_name("engagement")
    before = etl.load_dimension_summary(spark, feed, messages, target, as_of).collect()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(day_tables, "_stored_partitions", stop)  # called once the new rows are written
    with pytest.raises(KeyboardInterrupt):
        etl.load_dimension_summary(spark, feed.unionAll(feed), messages, target, as_of)
    assert before and sorted(etl.read_engagement(spark, target).collect()) == sorted(before)
    monkeypatch.undo()
    after = etl.load_dimension_summary(spark, feed.unionAll(feed), messages, target, as_of)
    assert after.agg({"views": "sum"}).first()[0] == 2 * sum(r.views for r in before)


def test_a_reader_that_began_before_a_load_ends_with_the_old_day(spark, one_day):
    feed, messages, as_of = one_day
    target = day_tables.new_name("engagement")
    before = etl.load_dimension_summary(spark, feed, messages, target, as_of)
    rows = sorted(before.collect())
    etl.load_dimension_summary(spark, feed.limit(0), messages, target, as_of)
    assert sorted(before.collect()) == rows and etl.read_engagement(spark, target).count() == 0


def test_rounded_ratio_takes_true_halves_to_even(spark):
    rows = spark.createDataFrame([(1, 8), (23, 40), (3, 8), (1, 3), (5, 0)], "n long, d long")
    assert [r[0] for r in rows.select(rounded_ratio(F.col("n"), F.col("d"), 2)).collect()] == [0.12, 0.58, 0.38, 0.33, None]


def test_latest_values_before_the_first_report_are_none(spark, sf01):
    assert runs.metric_points_latest(spark, sf01, known_at="2020-01-01T00:00:00Z").count() == 0


def test_gaps_cross_midnight_and_ignore_the_edges(spark):
    from feedpulse.operators import metric_store

    def point(shard, text):
        return (shard, "dau", at(text), 1.0, at(text))

    rows = [
        point("a", "2024-01-01T23:15"),
        point("a", "2024-01-01T23:30"),
        point("a", "2024-01-02T00:30"),
        point("a", "2024-01-04T00:00"),
        point("b", "2024-01-01T10:00"),
    ]
    gaps = metric_store.metric_points_gaps(spark.createDataFrame(rows, schemas.METRIC_POINTS)).collect()
    got = sorted((g.shard, g.gap_start, g.gap_end, g.missing) for g in gaps)
    def naive(t):
        return at(t).replace(tzinfo=None)

    assert got == [
        ("a", naive("2024-01-01T23:45"), naive("2024-01-02T00:15"), 3),
        ("a", naive("2024-01-02T00:45"), naive("2024-01-03T23:45"), 189),
    ]


def test_reading_a_log_with_another_type_fails(spark, tmp_path):
    from feedpulse.sources import logs

    bad = spark.createDataFrame([(1, "1", "view")], "user_id int, post_id string, action string")
    bad.write.parquet(str(tmp_path / "feed_actions.parquet"))
    with pytest.raises(logs.SchemaMismatch, match="user_id: int instead of bigint"):
        logs.feed_actions(spark, str(tmp_path))


def test_first_seen_merge_ignores_day_order_and_repeats(spark, sf01, tmp_path):
    from feedpulse.plans import first_seen, runs
    from feedpulse.sources import logs

    feed, messages = logs.feed_actions(spark, sf01), logs.message_actions(spark, sf01)
    days = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(91)]
    shuffled = list(reversed(days[40:])) + days[:45]
    table = str(tmp_path / "first_seen")
    first_seen.merge_days(spark, table, feed, messages, shuffled[:60], days_per_merge=15)
    merged = first_seen.merge_days(spark, table, feed, messages, shuffled[50:], days_per_merge=30)
    expected = runs.user_first_seen(spark, sf01, as_of="2026-06-01T00:00:00+00:00")
    assert merged.exceptAll(expected).count() == 0 and expected.exceptAll(merged).count() == 0
