"""Batches of question families and how much each batch would sort.

Family keys are numbered in sorted order without a single-task window
(``global_row_number``), dealt round-robin into buckets at several batch sizes in one pass,
and the history of a batch is found by joining on the family key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import family_key
from strata.functions.sequences import dense_rank_within, global_row_number

# Batch levels and their bucket counts (divisors): G1 deals the keys into 300000 buckets, G5 into 150.
LEVELS: tuple[tuple[str, int], ...] = (("G1", 300000), ("G2", 30000), ("G3", 3000), ("G4", 300), ("G5", 150))
ROW_OVERHEAD_BYTES = 24
SORT_BUDGET_BYTES = 64 * 1024 * 1024


def distinct_families(posts: DataFrame) -> DataFrame:
    """key: one row per family key (parentid above 0, else the post's id)."""
    return posts.select(family_key("parentid", "id").alias("key")).distinct()


def numbered_families(posts: DataFrame) -> DataFrame:
    """key, rn: the distinct family keys numbered 1, 2, ... in ascending order."""
    return global_row_number(distinct_families(posts), ["key"])


def _dealt(numbered: DataFrame, levels: Sequence[tuple[str, int]]) -> DataFrame:
    deal = F.array(*[F.struct(F.lit(g).alias("grouping"), F.lit(m).alias("m")) for g, m in levels])
    return numbered.select("key", "rn", F.explode(deal).alias("lv")).select(
        "key", F.col("lv.grouping").alias("grouping"),
        (F.pmod(F.col("rn") - 1, F.col("lv.m")) + 1).cast("int").alias("bucket"),
    )


def round_robin_batches(numbered: DataFrame, levels: Sequence[tuple[str, int]] = LEVELS) -> DataFrame:
    """grouping, bucket, parent_count, parents: every non-empty bucket of every level, keys ascending."""
    return _dealt(numbered, levels).groupBy("grouping", "bucket").agg(
        F.count(F.lit(1)).cast("int").alias("parent_count"),
        F.sort_array(F.collect_list("key")).alias("parents"),
    )


def largest_batches(numbered: DataFrame, levels: Sequence[tuple[str, int]] = LEVELS) -> DataFrame:
    """grouping, bucket: per level, the bucket with most keys (ties to the lowest bucket).

    Found from bucket sizes alone; no member list is built for the other buckets.
    """
    sizes = _dealt(numbered, levels).groupBy("grouping", "bucket").agg(F.count(F.lit(1)).alias("n"))
    best = sizes.groupBy("grouping").agg(F.max(F.struct("n", (-F.col("bucket")).alias("nb"))).alias("b"))
    return best.select("grouping", (-F.col("b.nb")).cast("int").alias("bucket"))


def batch_members(numbered: DataFrame, best: DataFrame, levels: Sequence[tuple[str, int]] = LEVELS) -> DataFrame:
    """grouping, key: the families in each level's chosen bucket."""
    return _dealt(numbered, levels).join(F.broadcast(best), ["grouping", "bucket"], "left_semi").select("grouping", "key")


def largest_batch_per_level(numbered: DataFrame, levels: Sequence[tuple[str, int]] = LEVELS) -> DataFrame:
    """grouping, bucket, parent_count, parents of the largest bucket of each level."""
    best = largest_batches(numbered, levels)
    members = batch_members(numbered, best, levels)
    lists = members.groupBy("grouping").agg(
        F.count(F.lit(1)).cast("int").alias("parent_count"), F.sort_array(F.collect_list("key")).alias("parents")
    )
    return best.join(lists, "grouping").select("grouping", "bucket", "parent_count", "parents")


def batch_history(
    history: DataFrame, posts: DataFrame, members: DataFrame, post_columns: Sequence[str] = ("title", "body")
) -> DataFrame:
    """History rows of the member families, once per level: grouping, parentid, creationdate,
    posthistorytypeid, posttypeid and the post's ``post_columns``."""
    keyed = posts.select(F.col("id").alias("_pid"), family_key("parentid", "id").alias("parentid"),
                         "posttypeid", *post_columns)
    wanted = keyed.join(members.select(F.col("key").alias("parentid")).distinct(), "parentid", "left_semi")
    rows = history.select("postid", "creationdate", "posthistorytypeid").join(wanted, F.col("postid") == F.col("_pid"))
    return rows.join(members.withColumnRenamed("key", "parentid"), "parentid").select(
        "grouping", "parentid", "creationdate", "posthistorytypeid", "posttypeid", *post_columns
    )


def with_text_bytes(posts: DataFrame) -> DataFrame:
    """Adds ``text_bytes``, the UTF-8 length of title and body, so that joins needn't carry the texts."""
    return posts.withColumn("text_bytes", F.coalesce(F.octet_length("title"), F.lit(0)) + F.coalesce(F.octet_length("body"), F.lit(0)))


def ranked_history(rows: DataFrame) -> DataFrame:
    """Adds rwn: dense rank of creationdate within (grouping, family), nulls after all dates.

    Ranked without a per-family window (see ``dense_rank_within``), so the one family that
    draws answers from everywhere does not have to fit one task.
    """
    return dense_rank_within(rows, ["grouping", "parentid"], "creationdate", "rwn").select(
        "grouping", "parentid", "creationdate", "posthistorytypeid", "posttypeid", "title", "body",
        F.col("rwn").cast("bigint").alias("rwn"),
    )


def sort_footprint(
    rows: DataFrame, levels: Sequence[tuple[str, int]] = LEVELS,
    overhead: int = ROW_OVERHEAD_BYTES, budget: int = SORT_BUDGET_BYTES,
) -> DataFrame:
    """grouping, rows, bytes, budget_bytes, exceeds: bytes a batch would sort against a budget.

    A row weighs ``overhead`` plus its ``text_bytes`` (see ``with_text_bytes``).
    """
    weight = F.lit(overhead) + F.col("text_bytes")
    per = rows.groupBy("grouping").agg(F.count(F.lit(1)).alias("rows"), F.sum(weight).cast("bigint").alias("bytes"))
    names = rows.sparkSession.createDataFrame([(g,) for g, _ in levels], "grouping string")
    return names.join(per, "grouping", "left").select(
        "grouping",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.lit(budget).cast("bigint").alias("budget_bytes"),
        (F.coalesce("bytes", F.lit(0)) > budget).alias("exceeds"),
    )
