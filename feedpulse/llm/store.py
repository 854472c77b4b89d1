"""Stored intermediate tables and checked broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import run_dir

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage, so that a lost executor costs no recomputation and later
    reads agree with earlier ones.
    """
    path = f"{run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def every_column(df: DataFrame) -> list[Column]:
    """All columns of ``df``, also those whose names hold dots or backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast if it is counted at no more than ``limit`` narrow rows.

    A larger frame comes back as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= limit else df


_MODELS: dict[Callable[[], Any], Any] = {}


def trained(spark: SparkSession, train: Callable[[], Any]) -> Any:
    """What ``train`` returns, computed once in a Spark task and kept for later calls.

    A task has one core, so numpy does not spread small products over all of the
    driver's.
    """
    if train not in _MODELS:

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for _ in batches:
                yield pd.DataFrame({"model": [pickle.dumps(train())]})

        row = spark.range(0, 1, 1, 1).mapInPandas(run, "model binary").first()
        _MODELS[train] = pickle.loads(row.model)
    return _MODELS[train]
