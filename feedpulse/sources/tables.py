"""Writers for the stored tables.

* The outbox: messages keyed by job and run, replaced when a run is repeated.
* Snapshots: a table rewritten as a new numbered version; readers take the
  newest complete one, so a stopped write never becomes visible.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Partitioned writes ---------------------------------------------------------------------


def by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    ``rebalance`` lets adaptive execution split a partition value that is too
    large for one task, so a hot day never lands in a single task, while the
    write still produces few files per partition.
    """
    return df.hint("rebalance", *columns)


# Outbox ---------------------------------------------------------------------------------


def run_key(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S")


def write_outbox(messages: DataFrame, outbox: str, job: str, as_of: dt.datetime, few: bool = True) -> str:
    """Store a run's messages under (job, run); a repeated run replaces them.

    ``few`` messages go to one file.
    """
    folder = f"{outbox.rstrip('/')}/job={job}/run={run_key(as_of)}"
    (messages.coalesce(1) if few else messages).write.mode("overwrite").parquet(folder)
    return folder


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.option("basePath", outbox).parquet(outbox)


# Snapshots ------------------------------------------------------------------------------

_VERSION = re.compile(r"^v(\d{8})$")


def snapshot_versions(spark: SparkSession, table: str) -> list[int]:
    versions = []
    for name in list_names(spark, table):
        m = _VERSION.match(name)
        if m and exists(spark, f"{table}/{name}/{_SUCCESS}"):
            versions.append(int(m.group(1)))
    return sorted(versions)


def latest_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    versions = snapshot_versions(spark, table)
    if not versions:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(f"{table}/v{versions[-1]:08d}")


def write_snapshot(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version; it becomes visible only once complete."""
    versions = snapshot_versions(spark, table)
    number = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{table}/v{number:08d}")
    return number
