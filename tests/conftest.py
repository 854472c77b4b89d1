"""Shared fixtures: a local Spark session, the test tables and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedpulse.plans import event_logs
from feedpulse.session import build_session
from feedpulse.sources import day_tables, logs

TABLES = ("feed_actions", "message_actions", "metric_points", "engagement_daily")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def stored(spark, sf01) -> str:
    """The same tables by name: the logs stored by day from two deliveries each, the others as they are."""
    database = day_tables.new_name("events")
    for name, read in (("feed_actions", logs.feed_actions), ("message_actions", logs.message_actions)):
        rows = read(spark, sf01)
        for part in (1, 0):
            event_logs.load_delivery(rows.where(F.abs(F.hash("user_id")) % 2 == part), database, name, f"part-{part}")
    for name in ("metric_points", "engagement_daily"):
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{sf01}/{name}.parquet'")
    return f"catalog:{database}"


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("f", float(value))
    if value is None:
        return ("null",)
    return ("s", str(value))


def canon_rows(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def assert_same(df, sql: str, tables_dir: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    assert [c.lower() for c in df.columns] == expected_cols
    expected = canon_rows(rel.fetchall())
    actual = canon_rows(df.collect())
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
