"""A Merkle manifest of a dataset: digests that prove each row, and what a changed row would make of them.

Rows of a group are leaves in order; every eight consecutive nodes have a parent, up to one root per
group, and the groups' roots have a tree of their own.  Aligned blocks of four levels (4,096 leaves)
are subtrees that one task builds, and blocks are the leaves of the next part of the tree.  A changed leaf makes a
new version of the tree: only its ancestors are copied, every other node is shared with the old one.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import checkpointed

FAN = 8
#: A path from a node to the root: per level, the digests to its left and to its right, joined.
_PATH = "left array<string>, right array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its UTF-8 size, a colon and itself, or `-` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf and its path give: what a reader computes to check a row."""
    return F.aggregate(F.arrays_zip(left.alias("l"), right.alias("r")), leaf,
                       lambda node, side: F.sha2(F.concat(side["l"], node, side["r"]), 256))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def subtree(leaves: list[str], total: int, height: int) -> list[list[str]]:
    """A block's leaves and the levels over them: `height` levels, or up to one node if its tree has no other block."""
    whole = total <= FAN**height
    levels = [leaves]
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[i: i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def sides(level: list[str]) -> list[tuple[str, str]]:
    """For each node of a level, its siblings to the left and to the right."""
    runs = [level[i: i + FAN] for i in range(0, len(level), FAN)]
    return [("".join(run[:k]), "".join(run[k + 1:])) for run in runs for k in range(len(run))]


def copied_path(leaf: str, left: list[str], right: list[str]) -> list[str]:
    """The new ancestors in the version that a changed leaf makes, the new root last."""
    copies = []
    for a, b in zip(left, right):
        leaf = _digest(a + leaf + b)
        copies.append(leaf)
    return copies


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each block: (tree, at, total, digest), the leaves of the next part of the tree."""
    size = FAN**height

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        at, total = rows["at"][0].as_py(), rows["total"][0].as_py()
        digest = subtree(rows["digest"].to_pylist(), total, height)[-1][0]
        return pa.table({"tree": rows["tree"][:1], "at": [at // size], "total": [-(-total // size)], "digest": [digest]})

    return nodes.select("tree", "at", "total", "digest", F.floor(F.col("at") / size).alias("_block")).groupBy(
        "tree", "_block").applyInArrow(top, "tree string, at bigint, total bigint, digest string")


def _lay_paths(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Add the path of every node, its tree's root, and the ancestors copied for its `altered` digest if it has one.

    `above` has the path of each block and its tree's root (tree, at, left, right, subroot).
    """
    def lay(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        up_left, up_right = block["left"][0].as_py(), block["right"][0].as_py()
        levels = subtree(rows["digest"].to_pylist(), rows["total"][0].as_py(), height)[:-1]
        beside = [sides(level) for level in levels]
        left, right, copies = [], [], []
        for i, altered in enumerate(rows["altered"].to_pylist()):
            steps = [side[i // FAN**k] for k, side in enumerate(beside)]
            left.append([a for a, _ in steps] + up_left)
            right.append([b for _, b in steps] + up_right)
            copies.append(None if altered is None else copied_path(altered, left[-1], right[-1]))
        text = pa.list_(pa.string())
        rows = rows.drop_columns(["_block"])
        for name, found in (("left", left), ("right", right), ("copied", copies)):
            rows = rows.append_column(name, pa.array(found, text))
        return rows.append_column("subroot", pa.repeat(block["subroot"][0], len(rows)))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    nodes = nodes.withColumn("_block", F.floor(F.col("at") / FAN**height))
    return nodes.groupBy("tree", "_block").cogroup(above.groupBy("tree", "at")).applyInArrow(
        lay, f"{columns}, {_PATH}, copied array<string>, subroot string")


def _climb(nodes: DataFrame, largest: int, height: int) -> DataFrame:
    """For blocks of all trees: their path within the tree, and its root (tree, at, left, right, subroot).

    `largest` is the number of leaves of the largest tree.
    """
    blocks = checkpointed(_blocks(nodes, height))
    none = F.array().cast("array<string>")
    if largest <= FAN**height:
        return blocks.select("tree", "at", none.alias("left"), none.alias("right"), F.col("digest").alias("subroot"))
    above = _climb(blocks, -(-largest // FAN**height), height)
    found = _lay_paths(blocks.withColumn("altered", F.lit(None).cast("string")), above, height)
    return found.select("tree", "at", "left", "right", "subroot")


def _in_order(leaves: DataFrame, few: int = 100_000) -> tuple[DataFrame, int]:
    """Add `at`, the place in its tree by key and digest, and `total`, the tree's size; and the greatest total.

    Key ranges are sorted on their own and begin where the ranges before them end.
    """
    order = ["tree", "key", "digest"]
    leaves = checkpointed(leaves)  # digests are computed once, not again to find the ranges
    leaves = checkpointed(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_row", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_row", 33)))
    ranges = leaves.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = checkpointed(ranges.select("tree", "_range", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                                        F.sum("_n").over(tree).alias("total")))
    largest, count = ranges.agg(F.max("total"), F.count("*")).first()
    ranges = F.broadcast(ranges) if count <= few else ranges  # a row per range and group
    placed = leaves.join(ranges, ["tree", "_range"]).withColumn("at", F.col("_row") + F.col("_shift"))
    return placed.drop("_row", "_range", "_shift"), largest or 0


@dataclass
class Manifest:
    """`rows`: key, digest, altered, subroot, root, left, right, copied; see `build_manifest`."""

    rows: DataFrame
    roots: DataFrame


def build_manifest(docs: DataFrame, key: str, group: str, digest: Column, altered: Column | None = None,
                   height: int = 4) -> Manifest:
    """The manifest of a table whose rows are ordered by `key` within each `group`.

    `digest` is each row's own digest.  `altered` may give another one, or null: what the row's digest
    would be after a change.  Per row, `left` and `right` are its path to the root (see `fold`), and
    `copied` lists the ancestors that differ in the version with its altered digest, up to that
    version's root.  `roots` has a row per group: group, subroot, root.

    A null group is a group of its own and comes first; others follow by their UTF-8 bytes.  Rows with
    equal keys, null ones included, stand in order of their digests.  No rows give no rows.  Only
    `key`, `group` and what the digests read are used, so other columns may have any names.  A task
    builds `height` levels at once.
    """
    altered = F.lit(None).cast("string") if altered is None else altered
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves, largest = _in_order(docs.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), altered.alias("altered")))
    above = _climb(leaves, largest, height)
    every = Window.partitionBy()  # a row per group
    tops = checkpointed(above.where("at = 0").select(
        F.lit("").alias("tree"), (F.row_number().over(every.orderBy("tree")) - 1).cast("long").alias("at"), F.count("*").over(every).alias("total"),
        F.col("subroot").alias("digest"), F.lit(None).cast("string").alias("altered"), F.col("tree").alias("group")))
    tops = checkpointed(_lay_paths(tops, _climb(tops, tops.count(), height), height).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), F.col("subroot").alias("root"),
        F.col("left").alias("_left"), F.col("right").alias("_right")))
    above = above.join(tops.select("tree", "_left", "_right"), "tree").select(
        "tree", "at", F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"), "subroot")
    one = tops.first()  # all groups have the same root; none without rows
    rows = _lay_paths(leaves, above, height).withColumn("root", F.lit(one and one["root"]).cast("string"))
    name = F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30))
    return Manifest(rows.select("key", "digest", "altered", "subroot", "root", "left", "right", "copied"),
                    tops.select(name.alias("group"), "subroot", "root"))
