"""Strict readers for the stored tables, as files or from the catalog.

A folder of tables holds ``<name>.parquet`` files. ``catalog:<database>`` stands
for a database instead, whose tables are read by name. Logs stored there by day
come with that day as ``event_date``, so that a filter on time can skip days.

``read_table`` checks the file schema against the declared one from the Parquet
footers (no data is read for the check) and then scans with the declared schema,
so filters and column pruning still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.functions.time import DAY
from feedpulse.sources import schemas

CATALOG = "catalog:"


class SchemaMismatch(ValueError):
    """A stored table's column types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found_types:
            problems.append(f"{field.name}: missing")
        elif found_types[field.name] != field.dataType:
            problems.append(
                f"{field.name}: {found_types[field.name].simpleString()} "
                f"instead of {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read a Parquet table with ``schema``, failing on a type mismatch when ``strict``."""
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_named(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` of a folder or database, failing on a type mismatch."""
    if not tables_dir.startswith(CATALOG):
        return read_table(spark, table_path(tables_dir, name), schema)
    stored = spark.table(f"{tables_dir.removeprefix(CATALOG)}.{name}")
    check_schema(stored.schema, schema, name)
    by_day = [DAY] if DAY in stored.columns and DAY not in schema.fieldNames() else []
    return stored.select(*schema.fieldNames(), *by_day)


def feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "feed_actions", schemas.FEED_ACTIONS)


def message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "message_actions", schemas.MESSAGE_ACTIONS)


def metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "metric_points", schemas.METRIC_POINTS)


def engagement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "engagement_daily", schemas.ENGAGEMENT_DAILY)
