"""Cut a corpus into shards of near-equal bytes with sampled splitters.

Documents are ordered by a key made of their text's hash and their id's hash,
so copies lie side by side. A sample drawn by size gives splitters that cut the
key line into many small ranges; exact sizes per range then decide which
consecutive ranges form a shard. No shard is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.store import stored

SHARDS = 16
RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16
#: A group of copies is kept in one range up to this many ranges' share of the weight.
UNCUT_RANGES = 4
_OWN = 0x7FFFFFFF


def _splitters(rows: DataFrame, ranges: int, samples: int) -> list[int]:
    """At most ``ranges`` - 1 keys that cut the rows into ranges of near-equal weight.

    A document weighs its size plus the mean size, so that neither bytes nor
    rows pile up in a range. It is drawn with a chance in proportion to that.
    """
    total = rows.agg(F.sum("size"), F.count("*")).first()
    if not total[1]:
        return []
    mean, step = total[0] / total[1], 2 * total[0] / ranges
    weight = F.col("size") + F.lit(mean)
    share = F.lit(2 * total[0] / samples)
    lot = F.shiftrightunsigned(F.xxhash64("key", F.lit(5)), 11) / F.lit(float(1 << 53))
    drawn = rows.where(lot * share < weight).select("key", F.greatest(weight, share).alias("weight"))
    group = F.col("key").bitwiseAND(~_OWN)
    upto = F.sum("weight").over(Window.orderBy("key"))
    cut = F.floor(F.col("upto") / step) > F.floor((F.col("upto") - F.col("weight")) / step)
    light = F.sum("weight").over(Window.partitionBy(group)) <= UNCUT_RANGES * step
    cuts = (
        drawn.groupBy("key").agg(F.sum("weight").alias("weight"))
        .withColumn("light", light)
        .withColumn("upto", upto)
        .where(cut)
        .select(F.when(F.col("light"), group).otherwise(F.col("key")).alias("key"))
        .distinct()
    )
    return sorted(r.key for r in cuts.collect())


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``, by halving steps over the sorted list."""
    steps = [1 << k for k in reversed(range(max(1, len(splitters)).bit_length()))]
    padded = splitters + [(1 << 63) - 1] * (2 * steps[0] - len(splitters))
    line = F.split(F.lit(",".join(map(str, padded))), ",").cast("array<bigint>")
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda at, step: F.when(F.get(line, at + step - 1) <= key, at + step).otherwise(at),
    )


def shard_by_size(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shards: int = SHARDS,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """A shard and a place in it for every document.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 in the shard). Shards hold near-equal
    sizes, as far as single documents allow. Copies share a shard unless they
    straddle a cut and outweigh several ranges. Null texts count as empty, null
    and repeated keys are allowed. No rows give no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        docs.select(
            F.col(key).alias("id"),
            (F.octet_length(body) + 1).cast("long").alias("size"),
            F.crc32(body.cast("binary")).alias("text_crc32"),
            F.xxhash64(body).bitwiseAND(~_OWN).bitwiseOR(F.xxhash64(key).bitwiseAND(_OWN)).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sharding",
    )
    ranges = shards * ranges_per_shard
    splitters = _splitters(rows, ranges, ranges * SAMPLES_PER_RANGE)
    rows = rows.withColumn("range", _range_of(F.col("key"), splitters))

    # Rows with one key cannot be told apart by splitters: an overfull range is dealt out by row.
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    load = F.col("bytes") / F.sum("bytes").over(every) + F.col("rows") / F.sum("rows").over(every)
    parts = (
        rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select("range", F.ceil(load * ranges / (4 * UNCUT_RANGES)).alias("parts"))
    )
    rows = rows.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")))

    in_order = Window.orderBy("range", "part")
    middle = F.sum("bytes").over(in_order) - F.col("bytes") / 2
    within = Window.partitionBy("shard").orderBy("range", "part")
    pieces = (
        rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .withColumn("shard", F.floor(middle * shards / F.sum("bytes").over(every)).cast("int"))
        .select("range", "part", "shard", (F.sum("rows").over(within) - F.col("rows")).alias("first_slot"))
    )
    place = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "row"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(pieces), ["range", "part"])
        .select(F.col("id").alias(key), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))
    )
