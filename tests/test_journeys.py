"""Hand-made cases for sessions, the audience flow, the activation funnel and the user-day table."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import journeys
from feedpulse.plans.user_days import load_user_days
from feedpulse.sources import schemas
from feedpulse.sources.day_tables import new_name
from tests.test_cases import at, feed_rows


def feed(spark, *rows):
    """Feed rows from (user_id, action, time); the values are made up for the test."""
    return feed_rows(spark, [(u, a, t, 1, 30, "iOS", "ads") for u, a, t in rows])


def no_messages(spark):
    return spark.createDataFrame([], schemas.MESSAGE_ACTIONS)


def test_a_pause_of_exactly_the_gap_stays_in_the_session(spark):
    log = feed(
        spark,
        (1, "view", "2026-03-02T23:50:00Z"),
        (1, "like", "2026-03-03T00:20:00Z"),
        (1, "share", "2026-03-03T00:50:00.000001Z"),
        (2, "view", "2026-03-02T10:00:00Z"),
    )
    sessions = journeys.user_sessions(log, no_messages(spark)).orderBy("user_id", "session_start")
    assert [(r.user_id, r.views, r.likes, r.messages) for r in sessions.collect()] == [(1, 1, 1, 0), (1, 0, 0, 0), (2, 1, 0, 0)]


def test_flow_over_a_week_without_activity(spark):
    log = feed(
        spark,
        (1, "view", "2026-03-02T10:00:00Z"),
        (2, "view", "2026-03-03T10:00:00Z"),
        (1, "view", "2026-03-09T10:00:00Z"),
        (2, "view", "2026-03-23T10:00:00Z"),
    )
    rows = [tuple(r) for r in journeys.audience_flow(log).orderBy("week").collect()]
    assert rows == [
        (dt.date(2026, 3, 2), 2, 0, 0, 0),
        (dt.date(2026, 3, 9), 0, 1, 0, 1),
        (dt.date(2026, 3, 23), 0, 0, 1, 0),
    ]


def test_funnel_counts_seven_days_and_leaves_out_unfinished_weeks(spark):
    log = feed(
        spark,
        (1, "view", "2026-03-02T10:00:00Z"),
        (1, "like", "2026-03-08T23:59:00Z"),
        (2, "view", "2026-03-02T10:00:00Z"),
        (2, "like", "2026-03-09T00:00:00Z"),
        (3, "view", "2026-03-04T10:00:00Z"),
    )
    rows = [tuple(r) for r in journeys.activation_funnel(log, no_messages(spark)).collect()]
    assert rows == [(dt.date(2026, 3, 2), "ads", 2, 2, 1, 0, 0)]


def test_user_days_replace_only_the_given_days(spark):
    target = new_name("user_days")
    old = feed(spark, (1, "view", "2026-03-02T10:00:00Z"), (1, "view", "2026-03-03T10:00:00Z"))
    load_user_days(spark, old, no_messages(spark), target)
    late = old.unionByName(feed(spark, (2, "view", "2026-03-02T11:00:00Z"), (2, "view", "2026-03-03T11:00:00Z")))
    day = at("2026-03-03").date()
    table = load_user_days(spark, late, no_messages(spark), target, day, day)
    assert sorted((r.event_date.day, r.user_id) for r in table.collect()) == [(2, 1), (3, 1), (3, 2)]
