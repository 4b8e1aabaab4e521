"""Numbering rows in a global order without funnelling them through one task.

A window with an ORDER BY but no PARTITION BY runs on a single task. Instead, rows are
range-partitioned on the order (balanced by sampling, so a hot key cannot take over a task),
sorted within each partition, and numbered there by ``monotonically_increasing_id``, whose
low 33 bits are the position within the partition. Per-partition row counts (one row per
partition, so their size is bounded by the partition count) give each partition its offset.
The ranges are sampled, and sampling twice can cut them differently, so they are stored once
and both the rows and the counts are read from there.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import written

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "rn") -> DataFrame:
    """``df`` with ``name``: 1, 2, ... in ``order`` (which should be unique for a stable numbering)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    local = written(
        ranged.select("*", F.spark_partition_id().alias("_pid"),
                      (F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS))).alias("_pos")),
        "numbered-ranges",
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_off")
    )


def dense_rank_within(df: DataFrame, keys: Sequence[str], ts: str, name: str = "rwn") -> DataFrame:
    """``df`` with ``name``: dense rank of ``ts`` within ``keys`` (1 for the earliest, nulls last).

    The distinct (keys, ts) pairs are numbered globally in (keys, ts) order; a pair's rank is
    its number minus the first number of its key, plus one. Numbering runs on balanced range
    partitions, so a key holding a large share of the rows is ranked by many tasks, and rows
    find their rank through an equi-join on (keys, ts), which spreads a hot key over its times.
    """
    order = [F.col(k) for k in keys] + [F.col(ts).asc_nulls_last()]
    pairs = df.select(*keys, ts).distinct()
    numbered = global_row_number(pairs, order, "_rn")
    firsts = numbered.groupBy(*keys).agg(F.min("_rn").alias("_first"))
    ranked = numbered.join(firsts, list(keys)).select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], F.col(ts).alias("_r_ts"),
        (F.col("_rn") - F.col("_first") + 1).alias(name),
    )
    cond = F.col(ts).eqNullSafe(F.col("_r_ts"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_r_{k}"))
    return df.join(ranked, cond).drop("_r_ts", *[f"_r_{k}" for k in keys])


def last_known(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], before: bool = False) -> DataFrame:
    """``df`` with each of ``columns`` set to its latest value that isn't null, within ``key`` and in ``order``.

    The row's own value counts unless ``before`` is set. ``key`` must not be null, and ``order``
    should tell the rows of a key apart. Rows lie in balanced ranges, so a key with a large share of
    them is spread over tasks. What a range takes over from earlier ones is one row per range.
    """
    ranged = written(df.repartitionByRange(key, *order).withColumn("_pid", F.spark_partition_id()), "ordered-ranges")
    edges = ranged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    ends = ranged.join(F.broadcast(edges), "_pid").filter(F.col(key) == F.col("_last")).groupBy("_pid", "_first", "_last").agg(
        *(F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(*order))).alias(f"_end_{c}") for c in columns)
    )
    same_key, ranges = Window.partitionBy("_last").orderBy("_pid"), Window.orderBy("_pid")
    so_far = ends.select("_pid", "_first", "_last", *(F.last(f"_end_{c}", ignorenulls=True).over(same_key).alias(f"_end_{c}") for c in columns))
    goes_on = F.lag("_last").over(ranges) == F.col("_first")
    carried = so_far.select("_pid", F.col("_first").alias("_key"), *(F.when(goes_on, F.lag(f"_end_{c}").over(ranges)).alias(f"_from_{c}") for c in columns))
    here = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else Window.currentRow)
    joined = ranged.withColumns({f"_here_{c}": F.last(c, ignorenulls=True).over(here) for c in columns}).withColumnRenamed("_pid", "_range").join(
        F.broadcast(carried), (F.col("_range") == F.col("_pid")) & (F.col(key) == F.col("_key")), "left"
    )
    return joined.withColumns({c: F.coalesce(f"_here_{c}", f"_from_{c}") for c in columns}).select(*df.columns)
