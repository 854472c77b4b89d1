"""A Merkle manifest of a dataset, with a proof for every row.

Rows become digests. Each group of rows has a tree over them in key order, and
one more tree stands over the groups' roots. A change in any row changes the root
of all; a row and its proof are enough to check the row against that root.

Proofs come from pointer jumping. Every node starts with its siblings and a
pointer to its parent. In each round a node takes over the siblings and the
pointer of the node it points to, which doubles the distance, until all point
to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.store import broadcast_if_small, every_column, stored

FANOUT = 8
#: Nodes with their siblings are broadcast up to this many rows, of a few kB each.
BROADCAST_NODES = 5_000
_TOP = -1


def record_digest(*values: Column) -> Column:
    """The sha256 of some values in order, in lowercase hex.

    Each value is written as its UTF-8 byte count, a colon and itself, a null as
    ``-``, so that different values never read alike.
    """
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to along ``path``, the siblings on each level."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def proof_text(path: Column) -> Column:
    """The digests of a path's siblings, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), "")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 in an order, ties in any order; no task sorts more than its range."""
    spread = stored(rows, "merkle").withColumn("_row", F.monotonically_increasing_id())
    ordered = stored(
        spread.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
        .withColumn("_at", F.monotonically_increasing_id()),
        "merkle",
    ).withColumn("_part", F.shiftright("_at", 33))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    parts = ordered.groupBy("_part").agg(F.count("*").alias("n"), F.min("_at").alias("first"))
    shifts = parts.select("_part", (before - F.col("first")).alias("_shift"))
    placed = ordered.join(F.broadcast(shifts), "_part")
    return placed.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _runs(nodes: DataFrame, fanout: int, *more: str) -> DataFrame:
    """Consecutive nodes of a tree gathered under their parent; a lone node is its own parent."""
    runs = nodes.groupBy("tree", "width", F.floor(F.col("pos") / fanout).alias("pos")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos").alias("at"), "digest", *more))).alias("members")
    )
    digests = F.array_join(F.transform("members", lambda m: m.digest), "")
    return runs.select(
        "tree", "pos", "members",
        F.when(F.col("width") > 1, F.ceil(F.col("width") / fanout)).otherwise(0).alias("width"),
        F.when(F.col("width") > 1, F.sha2(digests, 256)).otherwise(F.col("members")[0].digest).alias("digest"),
    )


def _siblings(members: Column, at: Column) -> Column:
    """The digests to the left and right of the member at index ``at``."""
    joined = lambda part: F.array_join(F.transform(part, lambda m: m.digest), "")
    return F.struct(
        joined(F.slice(members, F.lit(1), at)).alias("left"),
        joined(F.slice(members, at + 2, F.size(members))).alias("right"),
    )


def _levels(width: int, fanout: int) -> int:
    levels = 0
    while width > 1:
        width, levels = -(-width // fanout), levels + 1
    return levels


def _node(tree: Column, level: Column, pos: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), pos.cast("long").alias("pos"))


def _climbed(nodes: DataFrame, level: int, levels: int, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The links from nodes to their parents up to level ``levels``, and the roots found on each level.

    ``nodes`` have ``id``, ``tree``, ``pos``, ``width`` (how many the tree has on this level) and ``digest``.
    """
    links, roots = [], [nodes.where("width <= 1")]
    while level < levels:
        level += 1
        runs = stored(_runs(nodes.where("width > 1"), fanout, "id"), "merkle")
        top = F.col("width") == 1
        up = _node(F.col("tree"), F.when(top, _TOP).otherwise(level), F.col("pos"))
        links.append(
            runs.select(up.alias("up"), "members", F.posexplode("members").alias("at", "member")).select(
                "member.id", "up", F.array(_siblings(F.col("members"), F.col("at"))).alias("path")
            )
        )
        nodes = runs.select(up.alias("id"), "tree", "pos", "width", "digest")
        roots.append(nodes.where("width = 1"))
    return links, roots


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _paths_to_root(links: DataFrame, height: int) -> DataFrame:
    """``id`` and the whole ``path`` to the root of every node but the root, by doubling jumps."""
    paths, distance = stored(links, "merkle"), 1
    while distance < height:
        # Only nodes this high are pointed to. If they are too many to broadcast, each has a small share of the rest.
        high = paths.where((F.col("id.level") > distance) | (F.col("id.level") == _TOP) | (F.col("id.tree") == _TOP))
        further = high.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
        paths = stored(
            paths.join(broadcast_if_small(further, BROADCAST_NODES), "up", "left").select(
                "id",
                F.coalesce("next", "up").alias("up"),
                F.when(F.col("more").isNull(), F.col("path")).otherwise(F.concat("path", "more")).alias("path"),
            ),
            "merkle",
        )
        distance *= 2
    return paths.select("id", "path")


def prove_rows(records: DataFrame, digest: str = "leaf", group: str = "lang", key: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """Every row with its proof: all columns as ``record``, and ``subroot``, ``root`` and ``path``.

    ``digest`` holds each row's hex digest. Within a ``group`` the rows stand by
    ``key``; groups stand by value. Nulls come first, rows with equal keys by
    digest. ``fanout`` consecutive nodes are hashed into their parent until one
    remains, so a group of one row has that row's digest as its ``subroot``.
    ``path`` has one step per level, the digests to the ``left`` and ``right`` of
    the row's ancestor there: :func:`folded` gives ``root`` from it.
    No rows give no rows.
    """
    leaves = _numbered(
        records.select(
            F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
            F.struct(*every_column(records)).alias("record"),
        ),
        "group", "key", "digest",
    )
    groups = stored(leaves.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("width")), "merkle")
    n_groups, widest = groups.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    known = broadcast_if_small(groups.withColumnRenamed("group", "of"))
    leaves = leaves.join(known, leaves["group"].eqNullSafe(known["of"])).withColumn("pos", F.col("place") - F.col("tree"))
    runs = stored(_runs(leaves, fanout, "record"), "merkle")

    levels, top_levels = _levels(widest, fanout), _levels(n_groups, fanout)
    home = _node(F.col("tree"), F.when(F.col("width") > 1, 1).otherwise(_TOP), F.when(F.col("width") > 1, F.col("pos")).otherwise(0))
    links, roots = _climbed(runs.select(home.alias("id"), "tree", "pos", "width", "digest"), 1, levels, fanout)
    subroots = stored(_union(roots).select("id", "tree", "digest"), "merkle")
    tops = _numbered(subroots, "tree").select(
        "id", F.lit(_TOP).cast("long").alias("tree"), F.col("place").alias("pos"), F.lit(n_groups).cast("long").alias("width"), "digest"
    )
    top_links, root = _climbed(tops, 0, top_levels, fanout)
    root_digest = root[-1].select("digest").first()

    runs = runs.withColumn("id", home).join(
        broadcast_if_small(subroots.select("tree", F.col("digest").alias("subroot"))), "tree"
    )
    if links or top_links:
        runs = runs.join(_paths_to_root(_union(links + top_links), levels + top_levels), "id", "left")
    else:
        runs = runs.withColumn("path", F.lit(None).cast("array<struct<left: string, right: string>>"))
    own = F.when(F.size("members") > 0, F.array(_siblings(F.col("members"), F.col("at"))))
    return runs.select("members", "subroot", "path", "width", F.posexplode("members").alias("at", "member")).select(
        "member.record",
        "subroot",
        F.lit(root_digest and root_digest.digest).cast("string").alias("root"),
        F.concat(F.when(F.col("width") > 0, own).otherwise(F.array()), F.coalesce("path", F.array())).alias("path"),
    )
