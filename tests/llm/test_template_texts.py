"""Near duplicates among texts that share a template, some just linked and some just not."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedpulse.llm import jaccard

SHARED = 80


def text(rng: random.Random, own: int) -> str:
    return " ".join([*(f"t{k}" for k in range(SHARED)), *(f"w{rng.random()}" for _ in range(own))])


def test_texts_of_one_template_match_all_pairs(spark):
    rng = random.Random(9)
    texts = [text(rng, own) for own in range(8, 40) for _ in range(3)]
    sets = [jaccard.shingle_set(t.encode(), jaccard.WordCodes()).tolist() for t in texts]
    sets, root = [frozenset(s) for s in sets], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert 2 < len(set(root)) < len(root)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = jaccard.near_duplicates(docs).select("doc_id", "component_id").orderBy("doc_id").collect()
    assert [r.component_id for r in found] == root


def test_texts_that_share_only_a_template_are_never_paired(spark):
    """Keys in the order of a class's own words first: the template's words come too late to link two sets."""
    n, own = 100, 20
    keys = spark.range(300).select(
        F.lit(7).cast("long").alias("bit"), F.col("id").alias("class"), F.col("id").alias("root"),
        F.lit((100 * n - 175 * own) // 75).cast("long").alias("reach"), F.lit(n).cast("long").alias("n_shingles"),
        F.array_repeat(F.lit(0).cast("long"), jaccard.SKETCH_LONGS).alias("sketch"),
    )
    assert jaccard._pairs_apart(keys).isEmpty()
    assert jaccard._pairs_apart(keys.withColumn("reach", F.lit(n).cast("long"))).count() == 300 * 299 // 2


def test_sets_that_share_many_keys_meet_once(spark):
    """Two classes with the same sixty keys, in the same order."""
    n = 1_000
    keys = spark.range(120).select(
        (F.col("id") % 60).alias("bit"), F.floor(F.col("id") / 60).alias("class"), F.floor(F.col("id") / 60).alias("root"),
        F.floor((100 * n - 175 * (F.col("id") % 60)) / 75).alias("reach"), F.lit(n).cast("long").alias("n_shingles"),
        F.array_repeat(F.lit(0).cast("long"), jaccard.SKETCH_LONGS).alias("sketch"),
    )
    met = [tuple(r) for r in jaccard._meetings(keys).collect()]
    assert set(met) == {(0, 1)} and len(met) <= 2  # sets of one size meet from either side


def test_long_texts_on_both_sides_of_the_threshold(spark):
    """Made-up texts of about 1,024 shingles and more, paired with cut ones: three quarters of the shingles, or one less."""
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    texts = []
    for name, whole in (("a", 1_104), ("b", 1_200), ("c", 4_004)):
        full = words(name, whole)
        texts += [full, full[: (whole - 4) * 3 // 4 + 4], full[-((whole - 4) * 3 // 4 + 3) :]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6, 7: 6, 8: 8}
