"""The detector against a plain pandas computation on random weekly series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from feedpulse.operators import anomaly


def brute_force(points: pd.DataFrame, detector: anomaly.Detector) -> pd.DataFrame:
    rows = []
    for _, series in points.sort_values("date").groupby(["name", "week_day", "hour", "minute"]):
        values = series["metric"].tolist()
        for i, (date, metric) in enumerate(zip(series["date"], values)):
            history = pd.Series([v for v in values[: i + 1] if v is not None and not pd.isna(v)], dtype=float)
            q1 = history.quantile(0.25) if len(history) else None
            q3 = history.quantile(0.75) if len(history) else None
            last = values[max(0, i - detector.window + 1) : i + 1]
            full = len(last) == detector.window and all(v is not None and not pd.isna(v) for v in last)
            median = float(np.median(last)) if full else None
            med_diff = metric / median - 1 if median not in (None, 0) and metric is not None and not pd.isna(metric) else None
            verdict = None
            if metric is not None and not pd.isna(metric) and q1 is not None:
                t = detector.threshold
                passes = (med_diff is not None and (med_diff <= -t or med_diff >= t)) or (median == 0 and metric > 0)
                iqr = q3 - q1
                if passes and (metric <= q1 - detector.outer * iqr or metric >= q3 + detector.outer * iqr):
                    verdict = "probable"
                elif passes and (metric <= q1 - detector.inner * iqr or metric >= q3 + detector.inner * iqr):
                    verdict = "possible"
            rows.append((series["name"].iloc[0], date, q1, q3, median, verdict))
    return pd.DataFrame(rows, columns=["name", "date", "q1", "q3", "median", "severity"])


def test_backtest_matches_pandas(spark):
    rng = np.random.default_rng(11)
    start = dt.datetime(2024, 1, 1, 9, 0)
    rows = []
    for name in ("likes count", "ctr"):
        for slot in range(3):
            bucket = start + dt.timedelta(minutes=15 * slot)
            for week in range(20):
                if rng.random() < 0.15:
                    continue  # a missing week is skipped, not filled
                value = float(rng.integers(0, 6)) if rng.random() < 0.9 else float(rng.integers(20, 40))
                if name == "ctr" and rng.random() < 0.1:
                    value = None
                when = bucket + dt.timedelta(weeks=week)
                rows.append((name, when.isoweekday(), when.hour, when.minute, when, value))
    schema = "name string, week_day int, hour int, minute int, date timestamp, metric double"
    points = spark.createDataFrame(rows, schema)
    for detector in (anomaly.DEFAULT, anomaly.Detector(2.0, 4.0, 5, 0.3)):
        got = (
            anomaly.backtest_of(points, anomaly.SERIES, "date", "metric", detector)
            .select("name", "date", "q1", "q3", "median", "severity")
            .toPandas()
        )
        expected = brute_force(pd.DataFrame(rows, columns=["name", "week_day", "hour", "minute", "date", "metric"]), detector)
        merged = got.merge(expected, on=["name", "date"], suffixes=("", "_expected"))
        assert len(merged) == len(expected) == len(got)
        for column in ("q1", "q3", "median"):
            a = merged[column].astype(float)
            b = merged[f"{column}_expected"].astype(float)
            assert ((a - b).abs().fillna(0) < 1e-9).all() and (a.isna() == b.isna()).all(), column
        assert (merged["severity"].fillna("-") == merged["severity_expected"].fillna("-")).all()
