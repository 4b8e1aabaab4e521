"""A Merkle tree over a dataset's rows, and what a changed row does to it.

Every node is the digest of up to eight nodes below it. The tree is persistent: a changed leaf
gives a version of its own that copies only the leaf's ancestors and shares all other nodes.

Trees are built in aligned blocks of four levels (8**4 nodes). A block becomes one node of the next round, so
a few rounds over ever smaller tables reach the root. On the way back, each block learns the
siblings of its ancestors above it. With them a leaf's version climbs to its root without any
other block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strata.functions.sequences import global_row_number
from strata.session import written

RUN = 8

_PATH = "array<struct<before: string, after: string>>"
_PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*columns: Column) -> Column:
    """The SHA-256 of a row: each value after its length in bytes, ``-`` for null.

    The lengths keep neighbouring values apart, so different rows have different digests.
    """
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _digest(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def _levels(rows: pa.Table, height: int) -> list[list[str]]:
    """The levels of a block from its nodes up: to the root if it is a whole tree, else to ``height``."""
    levels = [rows["node"].to_pylist()]
    whole = not len(rows) or rows["size"][0].as_py() <= RUN**height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> list[dict]:
    """What stands before and after a node and each of its ancestors in their runs, from the bottom up."""
    path = []
    for level in levels[:-1]:
        start = at - at % RUN
        path.append({"before": "".join(level[start:at]), "after": "".join(level[at + 1 : start + RUN])})
        at //= RUN
    return path


def _blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("block", F.expr(f"pos div {RUN**height}")).groupBy("tree", "block")


def _climb(nodes: DataFrame, height: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each tree of nodes (``tree``, ``size``, ``pos``, ``node``), and the nodes of every round."""

    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        size, pos = (rows[c][0].as_py() for c in ("size", "pos"))
        node = _levels(rows, height)[-1][0]
        return pa.table({"tree": rows["tree"][:1], "size": [-(-size // RUN**height)], "pos": [pos // RUN**height], "node": [node]})

    rounds = [nodes.select("tree", "size", "pos", "node")]
    while True:
        tops = written(_blocks(rounds[-1], height).applyInArrow(top, "tree bigint, size bigint, pos bigint, node string"), "tree-round")
        if (tops.agg(F.max("size")).first()[0] or 1) == 1:
            return tops.select("tree", "node"), rounds
        rounds.append(tops)


def _descend(rounds: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The path (``tree``, ``pos``, ``path``) of every node of the first of ``rounds``, from those above the last."""

    def paths(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        levels, rest = _levels(rows, height), upper["path"][0].as_py()
        found = [_siblings(levels, at) + rest for at in range(len(rows))]
        return pa.table({"tree": rows["tree"], "pos": rows["pos"], "path": pa.array(found, _PATH_TYPE)})

    for nodes in reversed(rounds):
        upper = above.withColumnRenamed("pos", "block").groupBy("tree", "block")
        above = _blocks(nodes, height).cogroup(upper).applyInArrow(paths, f"tree bigint, pos bigint, path {_PATH}")
    return above


def _versions(leaves: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Copies the ancestors of each leaf: those in its block, then those above it."""

    def copy(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        levels = _levels(rows, height)
        rest, subroot = upper["path"][0].as_py(), upper["subroot"][0].as_py()
        found = []
        for at, (leaf, node) in enumerate(zip(levels[0], rows["changed"].to_pylist())):
            path, copies, changed = _siblings(levels, at) + rest, [], node != leaf
            for step in path:
                node = _digest(step["before"] + node + step["after"])
                if changed:
                    copies.append(node)
            found.append((_digest("".join(s["before"] + s["after"] for s in path)), copies, node))
        proofs, copies, roots = zip(*found) if found else ((), (), ())
        return pa.table({
            "id": rows["id"], "leaf": rows["node"], "subroot": pa.array([subroot] * len(rows), pa.string()), "proof": pa.array(proofs, pa.string()),
            "copies": pa.array(copies, pa.list_(pa.string())), "version_root": pa.array(roots, pa.string()),
        })

    upper = above.withColumnRenamed("pos", "block").groupBy("tree", "block")
    return _blocks(leaves, height).cogroup(upper).applyInArrow(
        copy, "id bigint, leaf string, subroot string, proof string, copies array<string>, version_root string"
    )


def leaf_versions(
    leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", changed_col: str = "changed",
    height: int = 4,
) -> DataFrame:
    """The tree over all leaves, and the version of it that each leaf gives when it alone changes.

    ``leaves`` has one row per leaf with its digest and, in ``changed_col``, the digest of the row
    as it is found now (null: as it was). Each group has a tree of its leaves by ascending id. The
    roots of these trees, by group, are the leaves of the top tree. While a level has several
    nodes, every eight consecutive ones (fewer at the end) become one node, their digest; a lone
    leaf is its tree's root.

    Returns ``id``, ``leaf``, ``subroot`` (the root of its group), ``root``, ``proof`` (the digest of
    the siblings on the way to the root, bottom up and left to right), ``copies`` (the nodes that the
    version doesn't share with the tree, bottom up; none for an unchanged leaf), ``version_root``,
    folded from the leaf as found now and its siblings, and ``verified``, whether that is ``root``.
    A task holds blocks of 8**``height`` leaves.

    Null ids and groups come first. Rows repeated with one id are leaves each, ordered by digest.
    Other columns are ignored; an empty table gives an empty result.
    """
    rows = leaves.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(group_col).alias("group"), F.col(leaf_col).alias("node"),
        F.coalesce(changed_col, leaf_col).alias("changed"),
    )
    in_order = [F.col(c).asc_nulls_first() for c in ("group", "id", "node", "changed")]
    placed = global_row_number(rows, in_order, "place")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = written(global_row_number(groups, in_order[:1], "tree").withColumnRenamed("group", "of"), "trees")
    stored = written(
        placed.join(trees, F.col("group").eqNullSafe(F.col("of")))
        .select("tree", "size", (F.col("place") - F.col("first")).alias("pos"), "id", "node", "changed"),
        "leaves",
    )
    subroots, rounds = _climb(stored, height)
    top = F.lit(0).cast("bigint")
    roots, top_rounds = _climb(
        subroots.select(top.alias("tree"), F.lit(trees.count()).alias("size"), (F.col("tree") - 1).alias("pos"), "node"),
        height,
    )
    nothing = roots.select("tree", top.alias("pos"), F.array().cast(_PATH).alias("path"))
    over_trees = _descend(top_rounds, nothing, height).select((F.col("pos") + 1).alias("tree"), top.alias("pos"), "path")
    over_blocks = written(_descend(rounds[1:], over_trees, height).join(subroots.withColumnRenamed("node", "subroot"), "tree"), "tree-paths")
    root = roots.first()
    return (
        _versions(stored, over_blocks, height)
        .withColumn("root", F.lit(root and root["node"]).cast("string"))
        .select("id", "leaf", "subroot", "root", "proof", "copies", "version_root", (F.col("version_root") == F.col("root")).alias("verified"))
    )
