"""Catalog tables partitioned by day, of which whole partitions are replaced in one step.

New rows are written to a folder of their own, beside what the table holds. Only
then is the partition pointed at that folder in the catalog. Readers see the old
rows or the new ones, never none, and a write that fails changes nothing. The
folders of replaced rows stay, since a reader may still be using them.

The catalog is the session's. For tables that outlast the session, give it a
persistent metastore.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.time import DAY
from feedpulse.session import run_dir
from feedpulse.sources.tables import by_partition


def create_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if the catalog has none, in a new folder of the cluster's shared one."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{run_dir(spark, 'databases')}'")


def new_name(prefix: str) -> str:
    """A name for a database or table that no other run has."""
    return f"{prefix}_{uuid.uuid4().hex}"


def create_table(
    spark: SparkSession, table: str, schema: T.StructType, partitions: tuple[str, ...] = (DAY,), location: str | None = None
) -> None:
    """Create ``table`` if the catalog has none, by default in a new folder of the cluster's shared one."""
    if spark.catalog.tableExists(table):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = location or run_dir(spark, "tables")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'"
    )


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def location_of(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
    return rows.first()["data_type"].rstrip("/")


def _literal(value: object) -> str:
    return "null" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _spec(keys: list[str], values: Iterable[object]) -> str:
    return "PARTITION (" + ", ".join(f"{k} = {_literal(v)}" for k, v in zip(keys, values)) + ")"


def _stored_partitions(spark: SparkSession, table: str, keys: list[str], rows: list) -> set[str]:
    """The names of the partitions of ``table`` among which those of ``rows`` may be."""
    last = {row[len(keys) - 1] for row in rows}
    spec = _spec(keys[-1:], last) if len(last) == 1 else ""
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {table} {spec}").collect()}


def replace_partitions(df: DataFrame, table: str, emptied: Iterable[tuple] = ()) -> None:
    """Replace every partition of ``table`` that ``df`` has rows for, and remove those in ``emptied`` that it has none for.

    New partitions become visible together. Existing ones change one after the
    other, each in one step.
    """
    spark, keys = df.sparkSession, partition_columns(df.sparkSession, table)
    columns = [c.name for c in spark.catalog.listColumns(table)]
    folder = f"{location_of(spark, table)}/{new_name('load')}"
    by_partition(df.select(*columns), *keys).write.partitionBy(*keys).parquet(folder)
    # Folders are listed by Spark, which also gives the partition values their types.
    written = (
        spark.read.schema(df.select(*columns).schema).parquet(folder)
        .select(*keys, F.regexp_replace("_metadata.file_path", "/[^/]+$", "").alias("folder")).distinct().collect()
    )
    stored, added = _stored_partitions(spark, table, keys, written), []
    for row in written:
        spec, place = _spec(keys, row[: len(keys)]), unquote(row.folder)
        if "/".join(place.split("/")[-len(keys) :]) in stored:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION {_literal(place)}")
        else:
            added.append(f"{spec} LOCATION {_literal(place)}")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    for values in set(emptied) - {tuple(row[: len(keys)]) for row in written}:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_spec(keys, values)}")


def replace_days(df: DataFrame, table: str, days: Iterable[dt.date] = ()) -> None:
    """Replace the days in ``df`` and in ``days``; those without rows end empty."""
    replace_partitions(df, table, [(day,) for day in days])


def stored_days(spark: SparkSession, table: str) -> list[dt.date]:
    """The days that have a partition."""
    names = [r[0].split("/")[0].removeprefix(f"{DAY}=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted({dt.date.fromisoformat(name) for name in names if name[:1].isdigit()})
