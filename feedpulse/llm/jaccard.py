"""Find documents whose word shingles overlap, exactly, with parity sketches.

A document is the set of its distinct five-word shingles. Each shingle flips one
bit of a sketch, so the bits in which two sketches differ are at most the
shingles in which the sets differ. Two sketches serve:

- a wide, sparse one, 2**64 bits kept as the positions of its set bits. Linked
  sets share at least three quarters of either, so by the pigeonhole principle
  one of the first ``n // 4 + 1`` set bits of each is the same. These bits, the
  rarest first, are the join keys. A key's place in that order bounds the size
  of the sets it can link its own to, so texts that share little more than a
  template do not meet under its words.
- dense ones, of 1,024 bits for all and wider by size for the pairs still left,
  whose Hamming distance discards most other pairs before the sets themselves
  are compared.

Documents with the same set form one class, and only classes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from feedpulse.llm.components import components
from feedpulse.llm.store import broadcast_if_small, every_column, stored
from feedpulse.llm.words import WordCodes, mixed, window_codes
from feedpulse.session import use_small_batches

SHINGLE_WORDS = 5
#: Sets are linked when 100 * shared >= PERCENT * united.
PERCENT = 75
SKETCH_LONGS = 16
#: Shingles seen this often by one task are reported as common; only the order of keys depends on it.
COMMON_IN_TASK = 5
COMMON_KEPT = 65_536
#: Documents of one key that one task sorts; keys of more are split and joined up again.
GROUP_ROWS = 100_000
_IN_TASK = 4_000_000
#: Two classes that also share one of so many keys before a key are not compared under it again.
KEYS_BEFORE = 3


def shingle_set(body: bytes, codes: WordCodes) -> np.ndarray:
    """Sorted distinct shingle codes of a UTF-8 text, in which A-Z count as a-z."""
    return np.unique(window_codes(codes.of(body.lower().split()), SHINGLE_WORDS))


def _set_code(shingles: np.ndarray) -> int:
    """One signed code for a whole set."""
    spread = mixed(shingles)
    return int(mixed(np.array([spread.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The dense parity sketch: shingle code modulo its width is the bit to flip."""
    flips = np.bincount((shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits(flips.astype(np.uint8) & 1, bitorder="little").view(np.int64)


def _wide_sketch(shingles: np.ndarray) -> bytes | None:
    """A parity sketch of at least one bit per shingle for texts that are too long for the dense one."""
    width = 1 << len(shingles).bit_length()
    if width <= 64 * SKETCH_LONGS:
        return None
    flips = np.bincount((shingles % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its class and sketch, then a row per shingle common in this task."""
    codes, seen, waiting, held = WordCodes(), {}, [], 0

    def count() -> None:
        found, least = np.concatenate(waiting), COMMON_IN_TASK - 1
        waiting.clear()
        found.sort()
        # A code seen n times stands n - least times where it also stands ``least`` places before.
        for code, times in zip(*np.unique(found[least:][found[least:] == found[:-least]], return_counts=True)):
            seen[int(code)] = seen.get(int(code), 0) + int(times) + least

    for batch in batches:
        sizes, classes, sketches, wide = [], [], [], []
        for body in batch.column("body").to_pylist():
            shingles = shingle_set(body, codes)
            sizes.append(len(shingles))
            classes.append(_set_code(shingles) if len(shingles) else None)
            sketches.append(_sketch(shingles))
            wide.append(_wide_sketch(shingles))
            waiting.append(shingles)
            held += len(shingles)
        if held > _IN_TASK:
            count()
            held = 0
        rows = len(sizes)
        offsets = pa.array(np.arange(rows + 1) * SKETCH_LONGS, pa.int32())
        sketch = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(sketches) if rows else [], pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("text_code"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
             sketch, pa.array(wide, pa.binary()), pa.nulls(rows, pa.int64())],
            ["key", "text_code", "n_shingles", "class", "sketch", "wide", "common"],
        )
    if waiting:
        count()
    if seen:
        rows = len(seen)
        found = np.fromiter(seen, np.uint64, rows).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.int64()), pa.array(list(seen.values()), pa.int64()),
             pa.nulls(rows, pa.int64()), pa.nulls(rows, pa.list_(pa.int64())), pa.nulls(rows, pa.binary()), pa.array(found, pa.int64())],
            ["key", "text_code", "n_shingles", "class", "sketch", "wide", "common"],
        )


def _key_rows(common: np.ndarray, counts: np.ndarray, group_rows: int):
    """A task that emits every class's join keys, once per class, the rarest shingles first."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, done = WordCodes(), set()
        for batch in batches:
            keys, classes, parts, reaches = [], [], [], []
            for body in batch.column("body").to_pylist():
                shingles = shingle_set(body, codes)
                own = _set_code(shingles)
                if not len(shingles) or own in done:
                    continue
                done.add(own)
                at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
                times = np.where(common[at] == shingles, counts[at], 0) if len(common) else np.zeros(len(shingles), np.int64)
                first = np.lexsort((shingles, times))[: len(shingles) * (100 - PERCENT) // 100 + 1]
                keys.append(shingles[first])
                # Part 0 is a whole key; the parts of a split one count from 1.
                splits = times[first] // group_rows
                parts.append(np.where(splits > 0, own % (splits + 1) + 1, 0).astype(np.int32))
                classes.append(np.full(len(first), own, np.int64))
                # A set first shared here shares at most the bits from here on, which bounds the size of the other.
                reaches.append((100 * len(shingles) - (100 + PERCENT) * np.arange(len(first))) // PERCENT)
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(parts)), pa.array(np.concatenate(classes)),
                     pa.array(np.concatenate(reaches), pa.int64())],
                    ["bit", "part", "class", "reach"],
                )

    return emit


def _could_link(a: str, b: str) -> Column:
    """False where sizes or sketches of two classes rule a link out."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differ = sum(
        (F.bit_count(F.get(f"{a}.sketch", F.lit(k)).bitwiseXOR(F.get(f"{b}.sketch", F.lit(k)))) for k in range(SKETCH_LONGS)),
        start=F.lit(0),
    )
    alike = 100 * F.least(size_a, size_b) >= PERCENT * F.greatest(size_a, size_b)
    return alike & ((100 + PERCENT) * differ <= (100 - PERCENT) * (size_a + size_b))


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def link(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = np.sort(np.concatenate([x, y]))
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= PERCENT * (len(both) - shared)

    return pd.Series([link(x, y) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(BooleanType())
def _sketches_allow(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    """False where wide sketches differ in too many bits; the wider one is folded to the other's width.

    A set without one has been compared on its dense sketch, to which the other's would fold.
    """

    def allow(x: bytes | None, y: bytes | None, size: int) -> bool:
        if x is None or y is None:
            return True
        x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
        differ = int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x))) ^ x).sum())
        return (100 + PERCENT) * differ <= (100 - PERCENT) * size

    return pd.Series([allow(x, y, size) for x, y, size in zip(a, b, sizes)], dtype=bool)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each class, once per task."""
    codes, done = WordCodes(), set()
    for batch in batches:
        rows = [
            (own, shingle_set(body, codes).tobytes())
            for own, body in zip(batch.column("class").to_pylist(), batch.column("body").to_pylist())
            if own not in done and not done.add(own)
        ]
        columns = zip(*rows) if rows else [()] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.binary()))], ["class", "shingles"]
        )


def _side(table: DataFrame, name: str, *columns: str) -> DataFrame:
    return table.select(F.col("class").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def _verified(pairs: DataFrame, classes: DataFrame, bodies: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose shingle sets are linked; only sets that the sketches leave are compared."""
    long = classes.where("wide IS NOT NULL").select("class", F.col("n_shingles").alias("size"), "wide")
    near = stored(
        pairs.join(_side(long, "a", "size", "wide"), "a", "left").join(_side(long, "b", "size", "wide"), "b", "left")
        .where(_sketches_allow("wide_a", "wide_b", F.coalesce(F.col("size_a") + F.col("size_b"), F.lit(0)))).select("a", "b"),
        "jaccard",
    )
    wanted = near.select(F.col("a").alias("class")).unionByName(near.select(F.col("b").alias("class"))).distinct()
    wanted = stored(classes.join(wanted, "class").select("class", F.col("text_code").alias("code"), F.col("key").alias("of")), "jaccard")
    texts = bodies.join(broadcast_if_small(wanted), F.col("key").eqNullSafe(F.col("of")) & (F.col("text_code") == F.col("code")))
    sets = stored(texts.select("class", "body").mapInArrow(_sets, "class long, shingles binary"), "jaccard")
    return stored(
        near.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
        .where(_linked("shingles_a", "shingles_b")).select("a", "b").distinct(),
        "jaccard",
    )


def _candidates(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct pairs of classes ``a`` < ``b`` that sizes and sketches allow."""
    pairs = rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
    facts = classes.select("class", "n_shingles", "sketch")
    return (
        pairs.join(facts.select(F.col("class").alias("a"), F.struct("n_shingles", "sketch").alias("x")), "a")
        .join(facts.select(F.col("class").alias("b"), F.struct("n_shingles", "sketch").alias("y")), "b")
        .where(_could_link("x", "y"))
        .select("a", "b")
    )


def _band(size: Column) -> Column:
    """Sizes within a fifth of each other or so; linked sets lie at most two bands apart."""
    return F.floor(5 * F.log(size)).cast("int")


def _meetings(keys: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of classes with different roots that may be linked and first meet under one of ``keys``.

    The smaller set of a pair must reach the larger one's size, and the larger
    one the smaller's; they are joined by key and band of the larger size. Sets
    that share many keys are paired under the first of them: each key comes with
    those before it in its class, and if one of these is shared as well, the pair
    was met there.
    """
    own = Window.partitionBy("class").orderBy(F.desc("reach"))
    keys = stored(
        keys.select("bit", "class", "root", "reach", "n_shingles", "sketch", F.collect_list("bit").over(own.rowsBetween(-KEYS_BEFORE, -1)).alias("before")),
        "jaccard",
    )
    most, side = F.least("reach", F.floor(F.col("n_shingles") * 100 / PERCENT)), F.struct("n_shingles", "sketch")
    small = keys.where("reach >= n_shingles").select(
        "bit", F.explode(F.sequence(_band(F.col("n_shingles")), _band(most))).alias("band"),
        F.col("class").alias("s"), F.col("root").alias("root_s"), most.alias("most_s"), F.col("before").alias("before_s"), side.alias("x"),
    )
    large = keys.select(
        "bit", _band(F.col("n_shingles")).alias("band"),
        F.col("class").alias("l"), F.col("root").alias("root_l"), F.col("reach").alias("reach_l"), F.col("before").alias("before_l"), side.alias("y"),
    )
    met = small.join(large, ["bit", "band"]).where(
        (F.col("root_s") != F.col("root_l")) & F.col("y.n_shingles").between(F.col("x.n_shingles"), F.col("most_s"))
        & (F.col("reach_l") >= F.col("x.n_shingles")) & ~F.arrays_overlap("before_s", "before_l") & _could_link("x", "y")
    )
    return met.select(F.least("s", "l").alias("a"), F.greatest("s", "l").alias("b"))


def _pairs_apart(keys: DataFrame) -> DataFrame:
    """The distinct pairs that meet under ``keys``."""
    return _meetings(keys).distinct()


def _class_roots(bodies: DataFrame, classes: DataFrame, common: DataFrame, group_rows: int) -> DataFrame:
    """``node`` and ``root`` for each class linked to a smaller one, directly or not."""
    table = common.groupBy("common").agg(F.sum("n_shingles").alias("n")).orderBy(F.desc("n"), "common").limit(COMMON_KEPT)
    table = table.toPandas()
    order = np.argsort(table["common"].to_numpy(np.int64).view(np.uint64))
    codes = table["common"].to_numpy(np.int64).view(np.uint64)[order]
    counts = table["n"].to_numpy(np.int64)[order]

    # Each shared key names one of its classes, by a different order for each key, as the others' partner.
    keys = bodies.select("body").mapInArrow(_key_rows(codes, counts, group_rows), "bit long, part int, class long, reach long")
    group = Window.partitionBy("bit", "part")
    turned = F.col("class").bitwiseXOR(F.col("bit"))
    shared = (
        keys.withColumn("low", F.min(turned).over(group))
        .withColumn("high", F.max(turned).over(group))
        .where("low <> high OR part > 0")
        .dropDuplicates(["bit", "part", "class"])  # of copies in several tasks
        .select("bit", "class", "reach", F.col("low").bitwiseXOR(F.col("bit")).alias("partner"))
    )
    shared = stored(shared, "jaccard")
    first = _verified(stored(_candidates(shared.select(F.col("class").alias("a"), F.col("partner").alias("b")), classes), "jaccard"), classes, bodies)

    # What the partners left apart is compared with the classes of other components that the same key can link.
    roots = components(first)
    placed = (
        shared.select("bit", "class", "reach").join(roots.withColumnRenamed("node", "class"), "class", "left")
        .select("bit", "class", "reach", F.coalesce("root", "class").alias("root"))
    )
    mixed_keys = placed.groupBy("bit").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    apart = placed.join(mixed_keys.select("bit"), "bit").join(classes.select("class", "n_shingles", "sketch"), "class")
    pairs = stored(_pairs_apart(apart), "jaccard")
    if pairs.isEmpty():
        return roots
    stars = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return components(stars.unionByName(_verified(pairs, classes, bodies)))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", group_rows: int = GROUP_ROWS
) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to.

    Returns the key, ``n_shingles`` (set size), ``component_id`` (the smallest
    key that links reach, the document's own included), ``text_code`` (a hash of
    the text) and ``root`` (a code of the component itself, which tells apart those
    without any key or with the same smallest one; null for texts without words).
    Documents with fewer than five words have one shingle of
    all their words. Null and blank texts have none and are linked with nothing.
    Repeated rows are copies like any others. A null key never names a
    component that holds another key.
    """
    use_small_batches(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    bodies = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(body).alias("text_code"), body.cast("binary").alias("body"))
    profiles = stored(
        bodies.mapInArrow(
            _profiles, "key long, text_code long, n_shingles long, class long, sketch array<long>, wide binary, common long"
        ),
        "jaccard",
    )
    rows = profiles.where("common IS NULL").drop("common")
    classes = stored(
        rows.where("class IS NOT NULL").groupBy("class").agg(
            F.min("key").alias("key"), F.min_by("text_code", F.coalesce("key", F.lit((1 << 63) - 1))).alias("text_code"),
            F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("wide").alias("wide"),
        ),
        "jaccard",
    )
    roots = _class_roots(bodies, classes, profiles.where("common IS NOT NULL"), group_rows)
    placed = classes.select("class", "key").join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "key", F.coalesce("root", "class").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("key").alias("component_id"))
    names = stored(placed.join(named, "root").select("class", "component_id", "root"), "jaccard")
    return rows.join(names, "class", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("class").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"), "text_code", "root",
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each component of near-duplicates, that with the smallest key.

    Documents without words are linked with nothing and all stay. Of rows that
    agree in key and text, one stays.
    """
    found = near_duplicates(docs, key, text).select(F.col(key).cast("long").alias("of"), "n_shingles", "root", "text_code")
    identities = stored(
        found.where("n_shingles > 0").groupBy("of", "text_code", "root").agg(F.count("*").alias("n")), "jaccard"
    )
    # Texts of one component that share the smallest key, or have none, are told apart by the text's code.
    best = identities.groupBy("root").agg(F.min(F.struct(F.col("of").isNull(), "of", "text_code")).alias("best"))
    gone = identities.join(best, "root").where(
        ~(F.col("of").eqNullSafe(F.col("best.of")) & (F.col("text_code") == F.col("best.text_code")))
    ).select("of", "text_code")
    repeated = identities.where("n > 1").select("of", "text_code").join(
        gone.select(F.col("of").alias("g"), F.col("text_code").alias("t")), F.col("of").eqNullSafe(F.col("g")) & (F.col("text_code") == F.col("t")), "left_anti"
    )
    gone, repeated = stored(gone.distinct(), "jaccard"), stored(repeated, "jaccard")
    same = F.col(f"row.{key}").cast("long").eqNullSafe(F.col("of")) & (F.xxhash64(F.coalesce(F.col(f"row.{text}"), F.lit(""))) == F.col("text_code"))
    rows = docs.select(F.struct(*every_column(docs)).alias("row"))
    once = None if repeated.isEmpty() else rows.join(broadcast_if_small(repeated), same, "left_semi").select("row.*").dropDuplicates([key, text])
    kept = rows.join(broadcast_if_small(gone.unionByName(repeated)), same, "left_anti").select("row.*")
    return kept if once is None else kept.unionByName(once)
