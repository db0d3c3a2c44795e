"""A Merkle tree over the rows of a dataset: one root to publish, and a short proof for every row.

Each group of rows (a language, say) has a tree over its rows in key order, and one more tree joins
the groups' roots. A tree is built in blocks of about a thousand neighbouring nodes, so a group that
holds most of the table is spread over many tasks. Inside a block every level is one pass of lag and
lead columns: the first row of a node carries its digest, and the nodes beside it stand a fixed
number of rows away, as long as the node's slot and the length of its run allow. First children hash
their run into the parent. The tops of the blocks are the nodes of the next, much smaller pass.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from gridlens.llm.broadcasts import sent_if_small
from gridlens.session import cut_lineage

ARITY = 2
BLOCK_ROWS = 1024


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row's values in the given order.

    A value is written as its length in UTF-8 bytes, a colon and its text (integers in decimal), and
    a null as ``-``, so that different rows never give the same text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def _numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's place (from 0) in the order of the whole table."""
    ranged = cut_lineage(df.orderBy(*order)).withColumn("_id", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_part", F.shiftright("_id", 33)).withColumn("_id", F.col("_id").bitwiseAND((1 << 33) - 1))
    # One count for each partition; all that comes to the driver.
    offsets, total = [], 0
    for part, count in sorted(tuple(row) for row in ranged.groupBy("_part").count().collect()):
        offsets.append((part, total))
        total += count
    before = F.broadcast(df.sparkSession.createDataFrame(offsets, "_part long, _before long"))
    return ranged.join(before, "_part").withColumn(name, F.col("_id") + F.col("_before")).drop("_id", "_part", "_before")


def _climbed(nodes: DataFrame, levels: int, arity: int) -> DataFrame:
    """Climb some levels inside blocks: adds ``_path`` to all rows, and ``_top`` to the first of each block."""
    block = W.partitionBy("_tree", "_block").orderBy("_place")
    so_far = block.rowsBetween(W.unboundedPreceding, W.currentRow)
    place, count = F.col("_place"), F.col("_count")
    rows = nodes.withColumn("_block", F.floor(place / arity**levels)).withColumn("_top", F.col("_node"))
    for level in range(levels):
        step = arity**level
        number = F.floor(place / step)
        left = F.floor((count + step - 1) / step)
        slot = number % arity
        run = F.least(left - number + slot, F.lit(arity))
        before = [F.when(slot >= k, F.lag("_top", k * step).over(block)) for k in range(arity - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("_top", k * step).over(block)) for k in range(1, arity)]
        sides = [F.concat(*[F.coalesce(node, F.lit("")) for node in side]) for side in (before, after)]
        rows = rows.withColumns({"_left": sides[0], "_right": sides[1]})
        beside = F.when((place % step == 0) & (left > 1), F.struct(F.col("_left").alias("left"), F.col("_right").alias("right")))
        parent = F.when(left > 1, digest(F.col("_top"), F.col("_right"))).otherwise(F.col("_top"))
        rows = rows.withColumns({f"_beside{level}": beside, "_top": F.when(place % (step * arity) == 0, parent)})
    # The siblings of a node are those of all rows below it.
    path = F.array(*[F.last(f"_beside{level}", ignorenulls=True).over(so_far) for level in range(levels)])
    return rows.withColumn("_path", F.filter(path, F.isnotnull)).drop("_left", "_right", *[f"_beside{level}" for level in range(levels)])


def _proved(nodes: DataFrame, trees: int, arity: int) -> DataFrame:
    """Add ``_subroot``, ``_root`` and ``_path`` to the nodes (_tree, _place, _count, _node) of trees numbered from 0."""
    largest = nodes.agg(F.max("_count")).first()[0] or 0
    if largest > 1:
        levels = max(int(log(BLOCK_ROWS, arity) + 1e-9), 1)
        width = arity**levels
        rows = _climbed(nodes, levels, arity)
        tops = rows.where(F.col("_place") % width == 0)
        tops = tops.select("_tree", F.col("_block").alias("_place"), F.ceil(F.col("_count") / width).alias("_count"), F.col("_top").alias("_node"))
        above = _proved(cut_lineage(tops), trees, arity)
        above = above.select("_tree", F.col("_place").alias("_block"), "_subroot", "_root", F.col("_path").alias("_above"))
        joined = rows.drop("_top").join(above, ["_tree", "_block"])
        return joined.withColumn("_path", F.concat("_path", "_above")).drop("_above", "_block")
    if trees > 1:
        joint = nodes.select(F.lit(0).alias("_tree"), F.col("_tree").alias("_place"), F.lit(trees).alias("_count"), "_node")
        above = _proved(joint, 1, arity).select(F.col("_place").alias("_tree"), "_root", "_path")
        return nodes.join(above, "_tree").withColumn("_subroot", F.col("_node"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    return nodes.withColumns({"_subroot": F.col("_node"), "_root": F.col("_node"), "_path": none})


def merkle_manifest(rows: DataFrame, group: str, key: str, arity: int = ARITY) -> DataFrame:
    """Add to rows with a ``leaf`` digest the roots over them and each row's proof.

    Inside a group, leaves stand in the order of ``key``, nulls first; rows with the same key are
    ordered by leaf. Groups stand in the order of their names, null first, in bytes. While a tree has
    several nodes, every ``arity`` neighbours (the last run may have fewer, even one) are hashed into
    one. New columns, which replace those of the same name: subroot, root and path, the siblings to
    the left and right on every level from the leaf to the root. An empty table stays empty.
    """
    new = {"subroot", "root", "path"}
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in new]).alias("_row"))
    row = lambda name: F.col("_row").getField(name)
    placed = _numbered(packed, [row(group), row(key), row("leaf")], "_at")
    groups = placed.groupBy(row(group).alias("_group")).agg(F.min("_at").alias("_first"), F.count("*").alias("_count"))
    groups = cut_lineage(_numbered(groups, [F.col("_group")], "_tree"))
    leaves = placed.join(sent_if_small(groups, F.col("_group").cast("string")), row(group).eqNullSafe(F.col("_group")))
    leaves = leaves.select("_row", "_tree", (F.col("_at") - F.col("_first")).alias("_place"), "_count", row("leaf").alias("_node"))
    proved = _proved(leaves, groups.count(), arity)
    return proved.select("_row.*", F.col("_subroot").alias("subroot"), F.col("_root").alias("root"), F.col("_path").alias("path"))
