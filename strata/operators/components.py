"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import written


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", rows: int | None = None) -> DataFrame:
    """Component of every node that has an edge to another node.

    Returns ``node`` and ``component``, the smallest node reachable from it. Null ends, loops
    and repeated edges are ignored; an empty edge table gives an empty result. ``rows`` is about how many
    edges there are, if known.

    Every round hooks each node's larger neighbours, then the node itself, to the smallest node
    in its neighbourhood, until only stars remain. A round holds at most as many edges as the
    one before, smallest neighbours are pre-aggregated by task, and a hub is met only in plain
    joins, which adaptive execution can split. Rounds are cut by written tables.
    """
    a, b = F.col(src), F.col(dst)
    links = written(
        edges.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
        "component-edges",
        rows,
    )
    state = _fingerprint(links)
    while state[0]:
        links = written(_hook_self(_hook_larger(links)), "component-edges", state[0])
        state, before = _fingerprint(links), state
        if state == before:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _hook_larger(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node of its neighbourhood."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _hook_self(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(smallest, "hi").filter("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return smallest.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct()
