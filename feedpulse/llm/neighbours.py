"""Approximate nearest neighbours by inner product, with cross-polytope hashing.

A vector is rotated by fast Hadamard transforms with random signs and hashed to
the nearest signed axis. Near vectors tend to share an axis, so a query probes
its best axes in several tables and ranks what it finds by exact products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.store import stored

TABLES = 8
#: Share of all signed axes that a query probes in each table.
PROBED = 0.15
#: Vectors and queries that one task compares at a time.
BLOCK_ROWS = 20_000
SEED = 17


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    width, span = rows.shape[1], 1
    while span < width:
        pairs = rows.reshape(len(rows), -1, 2, span)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(rows), width)
        span *= 2
    return rows / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int, seed: int = SEED) -> np.ndarray:
    """How near each rotated vector is to every signed axis of a table."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rng = np.random.default_rng([seed, table, width])
    rows = np.zeros((len(vectors), width))
    rows[:, : vectors.shape[1]] = vectors
    for _ in range(3):
        rows = _hadamard(rows * rng.choice([-1.0, 1.0], width))
    return np.concatenate([rows, -rows], axis=1)


def _hashed(tables: int, probed: float | None):
    """Rows of (table, axis) for vectors: their own axis, or with ``probed`` a query's best ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                vectors = np.stack(rows["vector"].to_numpy()).astype(float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                for table in range(tables):
                    scores = axis_scores(vectors, table)
                    most = 1 if probed is None else max(1, round(probed * scores.shape[1]))
                    axes = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most < scores.shape[1] else np.tile(np.arange(most), (len(rows), 1))
                    yield pd.DataFrame({
                        "id": np.repeat(rows["id"].to_numpy(), most), "vector": rows["vector"].repeat(most).to_numpy(),
                        "bucket": axes.ravel() + (table << 32) + (size << 40),
                    })

    return run


def _best_of_block(k: int):
    """The k best vectors of a block for each query, never the query itself."""

    def run(key: tuple, base: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(base) and len(queries):
            base = base.sort_values("id")
            ids, vectors = base["id"].to_numpy(), np.stack(base["vector"].to_numpy()).astype(float)
            last = max(0, len(ids) - k)
            for at in range(0, len(queries), 512):
                own = queries["id"].to_numpy()[at : at + 512]
                sought = np.stack(queries["vector"].to_numpy()[at : at + 512]).astype(float)
                rough = sought @ vectors.T
                rough[own[:, None] == ids] = -np.inf
                bars = np.partition(rough, last, axis=1)[:, last]
                margins = 1e-9 * np.abs(np.where(np.isfinite(rough), rough, 0)).max(axis=1)
                for query, vector, row, bar, margin in zip(own, sought, rough, bars, margins):
                    near = np.flatnonzero((row >= bar - margin) & (row > -np.inf))
                    # Summed the same way for every pair, so that equal vectors tie wherever they lie.
                    scores = (vectors[near] * vector).sum(axis=1)
                    best = np.argsort(-scores, kind="stable")[:k]
                    found.append((query, ids[near[best]], scores[best]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return run


def _usable(vector: Column) -> Column:
    """True for vectors with finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _candidates(base: DataFrame, queries: DataFrame, k: int, tables: int, probed: float, block_rows: int) -> DataFrame:
    """Distinct (``query_id``, ``vec_id``) that are among the best of some bucket."""
    schema = f"id long, vector {base.schema['vector'].dataType.simpleString()}, bucket long"
    base = base.mapInPandas(_hashed(tables, None), schema)
    queries = queries.mapInPandas(_hashed(tables, probed), schema)
    # A bucket of any size is cut in blocks; each block of vectors meets each block of queries once.
    blocks = lambda df, name: df.groupBy("bucket").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))
    cuts = stored(blocks(base, "v").join(blocks(queries, "q"), "bucket"), "neighbours")
    line = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    base = base.join(F.broadcast(cuts), "bucket").select("id", "vector", "bucket", part("v").alias("i"), line("q").alias("j"))
    queries = queries.join(F.broadcast(cuts), "bucket").select("id", "vector", "bucket", line("v").alias("i"), part("q").alias("j"))
    found = base.groupBy("bucket", "i", "j").cogroup(queries.groupBy("bucket", "i", "j")).applyInPandas(
        _best_of_block(k), "query_id long, vec_id array<long>, score array<double>"
    )
    pairs = found.select("query_id", F.explode(F.arrays_zip("vec_id", "score")).alias("near"))
    return pairs.select("query_id", "near.*").dropDuplicates(["query_id", "vec_id"])


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
    tables: int = TABLES, probed: float = PROBED, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, the query's own key excepted.

    Both frames hold ``key`` and ``vector``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties by the smaller id. Null or zero vectors and
    those with null or non-finite components take no part; vectors are compared
    with those of their own length only. Queries for which the probed buckets
    hold fewer than ``k`` vectors are compared with all.
    """
    usable = lambda df: df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    # Of equal vectors only the k + 1 smallest ids can be an answer.
    same = Window.partitionBy("vector").orderBy("id")
    base = stored(usable(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n"), "neighbours")
    sought = stored(usable(queries), "neighbours")
    found = stored(_candidates(base, sought, k, tables, probed, block_rows), "neighbours")
    full = found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    short = sought.join(full, "id", "left_anti")
    if not short.isEmpty():
        found = found.join(full.select(F.col("id").alias("query_id")), "query_id", "left_semi").unionByName(
            _candidates(base, short, k, 1, 1.0, block_rows)
        )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
