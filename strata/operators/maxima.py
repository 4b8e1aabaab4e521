"""The maximum of one column, exactly or through a related column.

Every answer here is a single aggregation: partial results per task and one small merge,
with no sort of the table. Ordering "newest first, nulls first" is expressed as the maximum
of a struct whose leading fields say whether the value is null, so it stays a plain ``max``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _desc_nulls_first_key(*cols: str) -> Column:
    """A struct that is greatest for the row first in ORDER BY cols DESC NULLS FIRST."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def max_exact(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """The greatest non-null value of ``col`` over the whole table (null if none)."""
    return df.agg(F.max(col).alias(alias or f"max_{col}"))


def max_by_newest(df: DataFrame, col: str, proxy: str) -> DataFrame:
    """``col`` of the first row by ``proxy`` desc then ``col`` desc, nulls first in both.

    A lower bound on the maximum of ``col`` only when ``col`` never precedes ``proxy``.
    """
    best = F.max(_desc_nulls_first_key(proxy, col))
    return df.agg(best.alias("best")).select(F.col("best.v1").alias(col))


def latest_version(df: DataFrame, key: str, col: str, proxy: str) -> DataFrame:
    """For every non-null ``key``: ``col`` of its newest row by ``proxy`` (ties to the greater ``col``).

    A grouped aggregation, not a window: a hot key is merged from partial results computed
    in every task, so it does not have to fit one task.
    """
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(_desc_nulls_first_key(proxy, col)).alias("best"))
        .select(key, F.col("best.v1").alias(col))
    )


def max_within_backfill(df: DataFrame, col: str, proxy: str, limit: str = "1 YEAR") -> DataFrame:
    """Greatest ``col`` over rows with ``proxy`` > max(``proxy``) - ``limit``.

    A lower bound on the true maximum that a date-sorted or date-partitioned layout answers
    from its newest files; the bound is one scalar subquery.
    """
    bound = df.agg(F.max(proxy)).scalar() - F.expr(f"INTERVAL {limit}")
    return df.filter(F.col(proxy) > bound).agg(F.max(col).alias(f"max_{col}"))
