"""The Merkle manifest against trees built row by row in Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and each node's siblings from its level to the root."""
    proofs: list[list[str]] = [[] for _ in nodes]
    owners = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        parents, next_owners = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for k in range(len(run)):
                for leaf in owners[start + k]:
                    proofs[leaf] += run[:k] + run[k + 1 :]
            parents.append(digest(*run))
            next_owners.append(sum(owners[start : start + fanout], []))
        nodes, owners = parents, next_owners
    return nodes[0], proofs


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    """(key, leaf, subroot, root, proof) of (key, group, leaf) rows."""
    first = lambda value: (value is not None, value.encode() if isinstance(value, str) else value or 0)
    groups = sorted({g for _, g, _ in rows}, key=first)
    trees = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (first(r[0]), r[2])) for g in groups}
    climbed = {g: climb([r[2] for r in trees[g]], fanout) for g in groups}
    root, above = climb([climbed[g][0] for g in groups], fanout)
    return [
        (r[0], r[2], climbed[g][0], root, "".join(proof + above[k]))
        for k, g in enumerate(groups) for r, proof in zip(trees[g], climbed[g][1])
    ]


@pytest.mark.parametrize(
    "sizes, fanout",
    [({"a": 1}, 8), ({"a": 8}, 8), ({"a": 9, None: 1}, 8), ({"b": 137, "é": 1, None: 64, "a": 65, "": 3}, 8), ({"a": 40, "b": 7, "c": 1, "d": 2}, 2)],
)
def test_proofs_match_trees_built_by_hand(spark, sizes, fanout):
    rows = [(k * 7 % 1000 if k else None, g, digest(str(g), str(k))) for g, n in sizes.items() for k in range(n)]
    table = spark.createDataFrame(rows, "`doc.id` long, place string, tree string").withColumn("pos", F.lit("x")).repartition(5)
    proven = merkle.prove_rows(table, "tree", "place", "`doc.id`", fanout)
    found = proven.select(
        "record.*", "subroot", "root", merkle.proof_text(F.col("path")).alias("proof"),
        merkle.folded(F.col("record.tree"), F.col("path")).alias("folded"),
    ).collect()
    assert all(r.folded == r.root for r in found)
    order = lambda row: tuple(map(str, row))
    assert sorted(((r["doc.id"], r.tree, r.subroot, r.root, r.proof) for r in found), key=order) == sorted(expected(rows, fanout), key=order)


def test_repeated_rows_and_an_empty_table(spark):
    leaf = digest("same")
    rows = spark.createDataFrame([(1, "a", leaf)] * 20, "doc_id long, lang string, leaf string")
    proven = merkle.prove_rows(rows)
    assert proven.count() == 20
    assert proven.where(merkle.folded(F.lit(leaf), F.col("path")) != F.col("root")).count() == 0
    assert merkle.prove_rows(rows.limit(0)).count() == 0


def test_digests_tell_nulls_lengths_and_borders_apart(spark):
    rows = [("a", "bc", 5), ("ab", "c", 5), (None, "", 5), ("", None, 5), ("-", "é" * 100_000, None)]
    table = spark.createDataFrame(rows, "x string, y string, n int")
    found = [r[0] for r in table.select(merkle.record_digest(F.col("x"), F.col("y"), F.col("n"))).collect()]
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert found == [digest(*map(write, r)) for r in rows]
