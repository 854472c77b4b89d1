"""Experiment results against hand-computed cases; forecasts against their later values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.numeric import normal_p_value
from feedpulse.operators import experiments, forecast
from feedpulse.plans import runs
from feedpulse.sources import logs, schemas
from tests.test_cases import at

# Made-up likes and views per user of two groups.
GROUPS = {0: {1: (1, 2), 2: (0, 3), 3: (2, 2)}, 1: {11: (3, 3), 12: (1, 4)}}


def log(spark, groups, also=()):
    """Feed rows with these counts; ``also`` adds (user, action, group) rows."""
    rows = [
        (user, action, group)
        for group, users in groups.items() for user, (likes, views) in users.items()
        for action in ["like"] * likes + ["view"] * views
    ]
    columns = {"user_id": F.col("u"), "action": F.col("a"), "exp_group": F.col("g"), "time": F.lit(at("2026-03-02T10:00"))}
    table = spark.createDataFrame([*rows, *also], "u long, a string, g int")
    return table.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FEED_ACTIONS])


def test_results_equal_a_hand_computed_case(spark):
    feed = log(spark, GROUPS, also=[(5, "like", 0), (5, "like", 1), (11, "share", 1)])  # user 5 is in both groups
    found = {r.metric: r for r in experiments.experiment_results(feed, spark.createDataFrame([], schemas.MESSAGE_ACTIONS)).collect()}
    assert set(found) == {"ctr", "likes", "views", "messages"}

    def value_and_variance(pairs):
        n, y = len(pairs), sum(b for _, b in pairs)
        r = sum(a for a, _ in pairs) / y
        return r, n / (n - 1) * sum((a - r * b) ** 2 for a, b in pairs) / y**2

    cases = {"ctr": lambda likes, views: (likes, views), "likes": lambda likes, views: (likes, 1), "views": lambda likes, views: (views, 1)}
    for metric, pair in cases.items():
        (a, var_a), (b, var_b) = (value_and_variance([pair(*c) for c in GROUPS[g].values()]) for g in (0, 1))
        error = math.sqrt(var_a + var_b)
        expected = (0, 1, 3, 2, a, b, b - a, error, math.erfc(abs(b - a) / error / math.sqrt(2)))
        assert tuple(found[metric])[1:] == pytest.approx(expected)
    assert found["messages"].std_error == 0 and found["messages"].p_value is None


def test_a_group_of_one_user_has_no_error(spark):
    feed = log(spark, {0: {1: (1, 0)}, 1: GROUPS[1]})
    rows = experiments.experiment_results(feed, spark.createDataFrame([], schemas.MESSAGE_ACTIONS)).collect()
    assert len(rows) == 4 and all(r.std_error is None and r.p_value is None for r in rows)
    assert next(r for r in rows if r.metric == "ctr").value_a is None


def test_p_values_match_the_error_function(spark):
    values = [0.0, 0.01, -1.0, 1.96, 2.82, 2.84, 4.0, -8.0, 30.0]
    found = spark.createDataFrame([(z,) for z in values], "z double").select(normal_p_value(F.col("z"))).collect()
    assert [r[0] for r in found] == pytest.approx([math.erfc(abs(z) / math.sqrt(2)) for z in values], rel=1e-12)


def test_forecasts_are_whole_and_beat_repeating_last_week(spark, sf01, odd):
    for tables_dir in (sf01, odd):
        points = logs.metric_points(spark, tables_dir)
        forecasts = runs.metric_points_forecast(spark, tables_dir).cache()
        series = points.where("value IS NOT NULL").select("shard", "name").distinct().count()
        assert forecasts.count() == 672 * series == forecasts.distinct().count()
        assert forecasts.where("forecast IS NULL OR forecast < 0 OR name = 'ctr' AND forecast > 1").count() == 0
    errors = forecast.forecast_errors(logs.metric_points(spark, sf01), runs.metric_points_forecast(spark, sf01)).collect()
    assert errors and all(r.error <= 0.9 * r.repeating_error for r in errors)


def test_forecast_of_short_series_and_later_reports(spark):
    start, hour = at("2026-03-02T00:00"), dt.timedelta(hours=1)
    rows = [("a", "ctr", start, 1.0, start + hour), ("a", "ctr", start + hour, 5.0, start + 99 * hour), ("b", "dau", start, None, start + hour)]
    found = forecast.forecast_week(spark.createDataFrame(rows, schemas.METRIC_POINTS), start + 24 * hour).collect()
    assert len(found) == 672 and {(r.shard, r.forecast) for r in found} == {("a", 1.0)}
    assert forecast.default_as_of(spark.createDataFrame([], schemas.METRIC_POINTS)) is None
