"""Stream sources, and day-partitioned tables kept current from micro-batches.

A micro-batch is reduced to additive facts, stored in partitions of its own:
(day, batch). The results that they change are recomputed from all stored facts
and written as the day's next version, beside the one that readers still use. A
batch replayed after a stop rewrites only its own facts and versions, so no other
batch's rows are ever at risk, no streaming state is held, and a row counts
however late it arrives. Once a day has many small parts of facts, one batch also
stores their sum, and the parts before it are not read again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.sources import tables

#: A day's facts are merged once they lie in this many parts.
MERGE_AFTER = 16
#: Beyond this many touched units, whole days are recomputed.
MOST_UNITS = 1_000
_MERGED = "upto-"
_PART = re.compile(rf"batch=({_MERGED})?(\d+)$")


def log_stream(spark: SparkSession, files: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files matching ``files`` (a folder or a glob), read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present at its start."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_values(df: DataFrame, column: str) -> list:
    """The distinct values of a small key column of a micro-batch (its days)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _write_part(df: DataFrame, table: str, day: str, part: str) -> None:
    (
        tables.by_partition(df.withColumn("batch", F.lit(part)), day).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day, "batch")
        .parquet(table)
    )


def _parts(spark: SparkSession, table: str, day_folder: str, before: int | None = None) -> list[str]:
    """The folders with a day's rows, oldest first, from the newest one that holds all rows up to it."""
    found = []
    for name in tables.list_names(spark, f"{table}/{day_folder}"):
        part = _PART.match(name)
        if part and (before is None or int(part[2]) < before):
            found.append((int(part[2]), part[1] is not None, f"{table}/{day_folder}/{name}"))
    found.sort()
    first = max((k for k, (_, merged, _) in enumerate(found) if merged), default=0)
    return [path for _, _, path in found[first:]]


def _read_parts(spark: SparkSession, table: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return tables.empty_frame(spark, schema)
    stored = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    return spark.read.schema(stored).option("basePath", table).parquet(*folders).select(*schema.fieldNames())


def _folder(day: str, value: object) -> str:
    return f"{day}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def update_days(
    facts: DataFrame,
    facts_table: str,
    result_table: str,
    day: str,
    summarise: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    batch_id: int,
    unit: str | None = None,
) -> list:
    """Store a micro-batch's ``facts`` and recompute the results that they change.

    ``summarise`` turns the facts of whole units from all batches into result
    rows; a unit is a day, or a part of one named by the column ``unit``. The
    day's other results are taken over. ``merge`` sums facts with equal keys: a
    day that gathered ``MERGE_AFTER`` parts gets one with all its facts.
    Returns the units that the batch touched.
    """
    spark, unit = facts.sparkSession, unit or day
    facts = facts.persist()
    try:
        touched = facts.select(day, unit).distinct().collect() if unit != day else facts.select(day).distinct().collect()
        if not touched:
            return []
        _write_part(facts, facts_table, day, str(batch_id))
    finally:
        facts.unpersist()
    folders = [_folder(day, value) for value in {row[0] for row in touched}]
    parts = {folder: _parts(spark, facts_table, folder) for folder in folders}
    crowded = [path for own in parts.values() if len(own) >= MERGE_AFTER for path in own]
    if crowded:
        _write_part(merge(_read_parts(spark, facts_table, crowded, facts.schema)), facts_table, day, f"{_MERGED}{batch_id}")

    stored = _read_parts(spark, facts_table, sum(parts.values(), []), facts.schema)
    earlier = {folder: _parts(spark, result_table, folder, batch_id)[-1:] for folder in folders}
    known = all(earlier[folder] or len(parts[folder]) == 1 for folder in folders)
    units = [row[-1] for row in touched]
    if unit == day or len(units) > MOST_UNITS or not known:
        results = summarise(stored)
    else:
        results = summarise(stored.where(F.col(unit).isin(units)))
        others = _read_parts(spark, result_table, sum(earlier.values(), []), results.schema)
        results = results.unionByName(others.where(~F.col(unit).isin(units)))
    _write_part(results, result_table, day, str(batch_id))
    return units


def replace_results(df: DataFrame, table: str, key: str, batch_id: int) -> None:
    """Write new results for every value of ``key`` in ``df``; readers see the old ones until these are complete."""
    _write_part(df, table, key, str(batch_id))


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest results of every day, or of every value of whatever column ``table`` is partitioned by."""
    newest = [_parts(spark, table, name)[-1:] for name in tables.list_names(spark, table) if "=" in name]
    return _read_parts(spark, table, sum(newest, []), schema)
