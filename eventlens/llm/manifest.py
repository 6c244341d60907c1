"""Merkle manifest of a table: one root that changes with any row, and a proof for each row.

Every row becomes a leaf, the SHA-256 of its fields. The leaves of a group,
in order, are the lowest level of a tree. On each level every run of eight
nodes is hashed into its parent until one node remains, the group's
subroot. The subroots are the leaves of a last tree, which gives the root.

A node's siblings stand at fixed distances from it, so lag and lead columns
supply them, masked by the node's slot in its run and by the length of the
run; the first child of each run hashes the parent. Three levels fit in a
block of 512 neighbouring nodes. A block is one window group, so that no
task gets a whole group of rows, however large. Blocks become the nodes of
the next tier, and proofs are handed down from tier to tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import store

RUN = 8
LEVELS = 3
BLOCK = RUN**LEVELS
STEP = "struct<left:string,right:string>"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of some fields: ``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    texts = [field.cast("string") for field in fields]
    return _sha256(F.concat(*[F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text))
                              for text in texts]))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda node, step: _sha256(F.concat(step["left"], node, step["right"])))


def siblings(steps: Column) -> Column:
    """All sibling hashes of a proof in one text, level by level and left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``pos``, the place of each row in its ``tree`` from 0, and ``nodes``, the rows of the tree.

    Rows are sorted over all tasks; each task's count of a tree's rows is
    added to the places in later tasks.
    """
    keys = ["tree", *order]
    laid = store(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                 .withColumn("_id", F.monotonically_increasing_id())
                 .withColumn("_task", F.shiftright("_id", 33)), "leaves")
    runs = laid.groupBy("tree", "_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    runs = runs.select("tree", "_task", "_first", before.alias("_before"), F.sum("_rows").over(tree).alias("nodes"))
    return (laid.join(runs, ["tree", "_task"]).withColumn("pos", F.col("_id") - F.col("_first") + F.col("_before"))
            .drop("_id", "_task", "_first", "_before"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Adds ``block``, the ``steps`` of each node inside its block and, on a block's first row, the block's ``top``.

    A level with a single node ends its tree: that node moves up unhashed.
    """
    nodes = nodes.withColumns({"block": F.expr(f"pos div {BLOCK}"), "top": F.col("hash")})
    rows = "(partition by tree, block order by pos"
    for level in range(LEVELS):
        stride = RUN**level
        place, width = f"(pos div {stride})", f"((nodes + {stride - 1}) div {stride})"
        slot = f"({place} % {RUN})"
        length = f"least({RUN}, {width} - {place} + {slot})"
        left = [f"if({slot} >= {back}, lag(top, {back * stride}) over {rows}), null)" for back in range(RUN - 1, 0, -1)]
        right = [f"if({slot} + {ahead} < {length}, lead(top, {ahead * stride}) over {rows}), null)"
                 for ahead in range(1, RUN)]
        stands = f"pos % {stride} = 0"
        step = (f"if({stands} and {width} > 1, named_struct('left', concat_ws('', {', '.join(left)}), "
                f"'right', concat_ws('', {', '.join(right)})), null)")
        parent = f"if({width} > 1, sha2(concat(top, _step{level}.right), 256), top)"
        nodes = nodes.withColumn(f"_step{level}", F.expr(step)).withColumn(
            "top", F.expr(f"if({stands} and {slot} = 0, {parent}, null)"))
    # The last node met on a level is the ancestor of the row, whose siblings are also the row's.
    met = [f"last(_step{level}, true) over {rows} rows unbounded preceding)" for level in range(LEVELS)]
    return nodes.withColumn("steps", F.expr(f"array_compact(array({', '.join(met)}))")).drop(
        *[f"_step{level}" for level in range(LEVELS)])


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The given nodes, their blocks as nodes, and so on up to one node for each tree."""
    tiers, widest = [nodes], nodes.agg(F.max("nodes")).first()[0] or 0
    while len(tiers) == 1 or widest > 1:
        blocks = _climb(tiers[-1]).filter(f"pos % {BLOCK} = 0").select(
            "tree", F.col("block").alias("pos"), F.expr(f"(nodes + {BLOCK - 1}) div {BLOCK}").alias("nodes"),
            F.col("top").alias("hash"))
        tiers.append(store(blocks, "blocks"))
        widest = -(-widest // BLOCK)
    return tiers


def _hand_down(tiers: list[DataFrame], tops: DataFrame, names: list[str]) -> DataFrame:
    """The lowest tier with the columns ``names`` of its tree's row in ``tops`` and all ``steps`` up to the root."""
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), *names, F.col("steps").alias("_above"))
    for tier in reversed(tiers[:-1]):
        joined = (_climb(tier).drop("top").join(above, ["tree", "block"])
                  .withColumn("steps", F.concat("steps", "_above")).drop("_above", "block"))
        above = joined.select("tree", F.col("pos").alias("block"), *names, F.col("steps").alias("_above"))
    return joined


def manifest(rows: DataFrame, fields: list[str], group: str, order: str,
             keep: dict[str, Column] | None = None) -> DataFrame:
    """``order, leaf, subroot, root, steps`` for every row, and the columns ``keep``, worked out from ``rows``.

    ``fields`` are hashed into the leaf, ``group`` names the trees and
    ``order`` sorts their leaves, nulls first; rows that tie are sorted by
    their leaves. ``steps`` holds, from the leaf to the root, the hashes
    left and right of the node, each joined to one text; ``folded`` leads
    from a leaf and its steps to the root. Rows that repeat are leaves of
    their own. A null group is a tree of its own, the first. Other columns
    are ignored, and an empty table gives no rows.
    """
    keep = keep or {}
    # A mark before each name sets the null group apart from an empty name.
    tree = F.when(rows[group].isNull(), "").otherwise(F.concat(F.lit("="), rows[group].cast("string")))
    leaves = rows.select(tree.alias("tree"), rows[order].alias("_order"), leaf_hash(*[rows[f] for f in fields]).alias(
        "hash"), *[column.alias(f"_keep_{name}") for name, column in keep.items()])
    tiers = _tiers(_numbered(leaves, ["_order", "hash"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("_tree"), "hash")
    upper = _tiers(_numbered(subroots, ["_tree"]))
    root = upper[-1].select("tree", F.col("hash").alias("root"), F.array().cast(f"array<{STEP}>").alias("steps"))
    tops = _hand_down(upper, root, ["root"]).select(F.col("_tree").alias("tree"), F.col("hash").alias("subroot"),
                                                    "root", "steps")
    return _hand_down(tiers, tops, ["subroot", "root"]).select(
        F.col("_order").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "steps",
        *[F.col(f"_keep_{name}").alias(name) for name in keep])
