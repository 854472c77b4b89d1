"""Mix sources to target weights with hash-threshold histograms.

Every document has a fixed place on a hash line. A source takes the documents
below a threshold on that line, so a larger budget always takes a superset of a
smaller one, and no rows are sorted. The threshold is found from word counts
per hash bucket; only the bucket in which the budget runs out is counted again
at a finer grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.store import BROADCAST_ROWS, every_column, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: The hash line has LEVELS * LEVEL_BITS bits; each level splits a bucket in 2 ** LEVEL_BITS.
LEVEL_BITS = 12
LEVELS = 3
#: Budget left by one threshold goes to documents that still fit, by another.
PASSES = 3


def word_count(text: Column) -> Column:
    """Words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_place(key: Column, seed: int) -> Column:
    """A document's place on the hash line, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - LEVELS * LEVEL_BITS)


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES
) -> DataFrame:
    """Target words per source, for rows of ``source`` and ``source_size``.

    Sources in code point order (null last) weigh ``weights``, repeating. They
    share all words by weight, but none gets more than ``most_copies`` times
    its own size; what is over goes to the others by weight. That is the same
    as ``min(cap, level * weight)`` for one common level, and the level is the
    largest of those that follow from taking the most limited sources as full.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        sources.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("level", rest / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _threshold(sized: DataFrame, budgets: DataFrame, nearest: bool) -> DataFrame:
    """The place ``below`` which each source's documents hold at most ``budget`` words, ``used``.

    ``nearest`` also takes the place at which the budget runs out if that comes
    closer to the budget. A source whose documents all fit gets a place behind
    the whole line.
    """
    bits = LEVELS * LEVEL_BITS
    found = budgets.select(
        F.col("source").alias("of"), "budget", F.lit(0).cast("long").alias("bucket"), F.lit(0.0).alias("used")
    )
    for level in range(1, LEVELS + 1):
        within = F.shiftright("place", bits - (level - 1) * LEVEL_BITS) == F.col("bucket")
        finer = F.shiftright("place", bits - level * LEVEL_BITS)
        counts = (
            sized.join(_hinted(found, budgets), F.col("source").eqNullSafe(F.col("of")) & within)
            .groupBy("of", "budget", "used", finer.alias("finer"))
            .agg(F.sum("size").cast("double").alias("words"))
        )
        behind = F.shiftleft(F.col("bucket") + 1, LEVEL_BITS).alias("finer")
        end = found.select("of", "budget", "used", behind, F.lit(float("inf")).alias("words"))
        upto = F.col("used") + F.sum("words").over(Window.partitionBy("of").orderBy("finer"))
        fits = F.col("upto") <= F.col("budget")
        found = (
            counts.unionByName(end)
            .withColumn("upto", upto)
            .groupBy("of", "budget")
            .agg(
                F.min(F.when(~fits, F.col("finer"))).alias("bucket"),
                F.coalesce(F.max(F.when(fits, F.col("upto"))), F.max("used")).alias("used"),
                F.min(F.when(~fits, F.col("upto"))).alias("beyond"),
            )
        )
    closer = F.lit(nearest) & (F.col("beyond") - F.col("budget") < F.col("budget") - F.col("used"))
    return found.select(
        "of",
        (F.col("bucket") + closer.cast("long")).alias("below"),
        F.when(closer, F.col("beyond")).otherwise(F.col("used")).alias("used"),
    )


def _hinted(df: DataFrame, sources: DataFrame) -> DataFrame:
    """A frame of one row per source, broadcast if there are few sources."""
    return F.broadcast(df) if sources.count() <= BROADCAST_ROWS else df


def _taken_once(size: Column, place: Column) -> Column:
    """True for a document that some threshold of its source takes beside the whole copies."""
    taken = F.lit(False)
    for step in range(PASSES):
        taken = taken | ((size <= F.col(f"fits_{step}")) & (place < F.col(f"below_{step}")))
    return taken


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """One row per source: its size and target, whole copies, and the thresholds for one copy more.

    ``sized`` has ``source``, ``size`` and ``place``. The first threshold comes
    up to one document short of the target; the next ones fill that gap with
    documents small enough for it.
    """
    plan = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("copies", copies.cast("long")).withColumn(
        "budget", F.col("target") - F.col("copies") * F.col("source_size")
    )
    for step in range(PASSES):
        plan = plan.withColumn(f"fits_{step}", F.lit(0.0)).withColumn(f"below_{step}", F.lit(0).cast("long"))
    plan = stored(plan, "mixing")
    for step in range(PASSES):
        limits = plan.select(F.col("source").alias("of"), *[c for c in plan.columns if c[:5] in ("fits_", "below")], "budget")
        open_rows = sized.join(_hinted(limits, plan), F.col("source").eqNullSafe(F.col("of"))).where(
            ~_taken_once(F.col("size"), F.col("place")) & (F.col("size") <= F.col("budget"))
        )
        found = _threshold(open_rows.select("source", "size", "place"), plan.select("source", "budget"), step == PASSES - 1)
        plan = stored(
            plan.join(found, F.col("source").eqNullSafe(F.col("of")))
            .withColumn(f"fits_{step}", F.col("budget"))
            .withColumn(f"below_{step}", F.col("below"))
            .withColumn("budget", F.greatest(F.lit(0.0), F.col("budget") - F.col("used")))
            .select(*plan.columns),
            "mixing",
        )
    return plan


def mixing_ledger(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 11,
) -> DataFrame:
    """What the mix takes of every document.

    Returns one row per document: the key, ``size`` in words, ``source``,
    ``source_size``, ``target`` (words the mix wants of the source), ``copies``
    and ``taken`` (words, copies counted). A null or blank text has size 0 and
    is taken as its threshold says, for no words. A null source is a source of
    its own. Rows with the same key share one decision. No rows give no rows.
    """
    sized = stored(
        docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
        .withColumn("place", hash_place(F.col("key"), seed)),
        "mixing",
    )
    plan = mixing_plan(sized, weights, most_copies).withColumnRenamed("source", "of")
    total = F.col("copies") + _taken_once(F.col("size"), F.col("place")).cast("long")
    return (
        sized.join(_hinted(plan, plan), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("key").alias(key), "size", "source", "source_size", "target", total.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 11,
) -> DataFrame:
    """``docs`` as the mix takes them: a document taken twice comes twice, one not taken not at all.

    Columns stay as they are. Documents without words carry nothing to mix and
    stay once. The texts are not shuffled: each row meets its source's
    thresholds where it is read.
    """
    size, place = word_count(F.col("`" + text + "`")), hash_place(F.col("`" + key + "`"), seed)
    sized = stored(
        docs.select(F.col(source).alias("source"), size.alias("size"), place.alias("place")), "mixing"
    )
    plan = mixing_plan(sized, weights, most_copies)
    rows = docs.select(F.struct(*every_column(docs)).alias("row"), size.alias("size"), place.alias("place"))
    total = F.col("copies") + _taken_once(F.col("size"), F.col("place")).cast("long")
    wanted = F.when(F.col("size") == 0, F.lit(1)).otherwise(total).cast("int")
    return (
        rows.join(_hinted(plan, plan), F.col(f"row.{source}").eqNullSafe(F.col("source")))
        .select("row", F.explode(F.array_repeat(F.lit(True), wanted)))
        .select("row.*")
    )
