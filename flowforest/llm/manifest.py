"""A Merkle manifest of a table: one digest that vouches for every row.

Each row is a leaf. The leaves of a group, in order of their ids, are hashed
together three at a time until one digest is left, the group's subroot; the
subroots, in order of their groups, lead to the root in the same way. A row's
proof holds the digests that were hashed together with it and its ancestors, so
the row alone gives the root again, and any change to it shows.

Siblings are never looked up by joins: on the sorted leaves, the nodes of a
level stand at fixed distances, so lag and lead columns supply them, masked by
the node's slot in its run and by the length of the level. First children carry
their parent's digest on to the next level. Windows span a bounded stretch of
leaves, whose tops are the leaves of the next, much smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 3
#: Levels that one window covers; a stretch has FANOUT**LEVELS leaves.
LEVELS = 7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256, as hex text, of values that can't run into each other: each with its length in bytes, null as '-'."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf gives with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the row's number in its tree from 0, and the tree's ``size``; no tree has to fit in one task."""
    # Rows that are equal in all of ``order`` are interchangeable; ``spread`` lets ranges part them.
    rows = rows.withColumn("spread", F.monotonically_increasing_id())
    rows = rows.repartitionByRange("tree", *order, "spread").sortWithinPartitions("tree", *order, "spread").drop("spread")
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", "first", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("rows").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Add ``path``, the siblings on the LEVELS lowest levels, and ``top``, the digest of the stretch above them."""
    stretch = Window.partitionBy("tree", "stretch").orderBy("place")
    nodes = nodes.withColumn("stretch", F.expr(f"place div {FANOUT**LEVELS}")).withColumn("top", F.col("digest"))
    steps = []
    for level in range(LEVELS):
        width = FANOUT**level
        number, nodes_here = F.expr(f"place div {width}"), F.expr(f"(size + {width - 1}) div {width}")
        slot, first, open_ = number % FANOUT, F.col("place") % width == 0, nodes_here > 1
        shifts = range(1, FANOUT)
        nodes = nodes.withColumns({f"lag{d}": F.lag("top", d * width).over(stretch) for d in shifts} | {f"lead{d}": F.lead("top", d * width).over(stretch) for d in shifts})
        before = F.concat_ws("", *[F.when(slot >= d, F.col(f"lag{d}")) for d in reversed(shifts)])
        after = F.concat_ws("", *[F.when((slot < FANOUT - d) & (number + d < nodes_here), F.col(f"lead{d}")) for d in shifts])
        parent = F.when(first & (slot == 0), F.sha2(F.concat("top", after), 256))
        nodes = nodes.withColumns({
            f"step{level}": F.when(first & open_, F.struct(before.alias("before"), after.alias("after"))),
            "top": F.when(open_, parent).otherwise(F.col("top")),
        }).drop(*[f"{side}{d}" for side in ("lag", "lead") for d in shifts])
        steps.append(f"step{level}")
    # What a node's first leaf knows holds for all leaves below the node.
    so_far = stretch.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in [*steps, "top"]})
    return nodes.withColumn("path", F.filter(F.array(*steps), lambda step: step.isNotNull())).drop(*steps)


def _proved(nodes: DataFrame, largest: int) -> DataFrame:
    """Add ``proof`` and ``top``, the digest of the whole tree; no tree has more than ``largest`` nodes."""
    climbed, width = _climbed(nodes), FANOUT**LEVELS
    if largest <= width:
        return climbed.drop("stretch", "place", "size", "digest").withColumnRenamed("path", "proof")
    tops = climbed.where(F.col("place") % width == 0)
    tops = tops.select("tree", F.col("stretch").alias("place"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("top").alias("digest"))
    # A stretch knows its number among all stretches of the tree, so its leaves find the rest of their proof by it.
    upper = _proved(tops.withColumn("below", F.col("place")), -(-largest // width))
    upper = upper.select("tree", F.col("below").alias("stretch"), F.col("proof").alias("rest"), F.col("top").alias("all"))
    proved = climbed.drop("top", "place", "size", "digest").join(upper, ["tree", "stretch"])
    return proved.withColumn("proof", F.concat("path", "rest")).withColumnRenamed("all", "top").drop("path", "rest", "stretch")


def _trees(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, digest and more) with ``proof`` and ``top`` of each one's tree."""
    placed = _placed(rows, order)
    return _proved(placed, placed.agg(F.max("size")).first()[0] or 0)


def build_manifest(
    docs: DataFrame, columns: tuple[str, ...] = COLUMNS, id_col: str = "doc_id", group_col: str = "source", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per row: id, ``leaf``, ``subroot`` of its group, ``root``, ``proof`` and the columns named in ``keep``.

    ``columns`` enter the leaf. ``proof`` lists, level by level up to the root, the
    siblings ``before`` and ``after`` the row's ancestor. Leaves are in order of id,
    nulls first, and rows of one id in order of their digests; groups are in order of
    their UTF-8 bytes, null first. Repeated rows are leaves of their own. An empty
    table gives no row. Other columns may have any name.
    """
    group = F.col(group_col).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit(""))  # sorts like the group, null first
    kept = [F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)]
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf_digest(*columns).alias("digest"), *kept)
    leaves = _trees(leaves.withColumn("leaf", F.col("digest")), ["id", "digest"]).withColumnsRenamed({"top": "subroot", "proof": "own"})
    groups = _trees(_subroots(leaves), ["group"]).select(F.col("group").alias("tree"), F.col("proof").alias("rest"), F.col("top").alias("root"))
    out = leaves.join(groups, "tree").withColumn("proof", F.concat("own", "rest"))
    return out.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", *[F.col(f"kept{i}").alias(c) for i, c in enumerate(keep)])


def _subroots(leaves: DataFrame) -> DataFrame:
    """The subroots as leaves of one tree."""
    return leaves.groupBy(F.col("tree").alias("group")).agg(F.first("subroot").alias("digest")).withColumn("tree", F.lit(""))
