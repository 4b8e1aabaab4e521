"""Estimates for planning: distinct families, heavy users, and percentile cuts of large cohorts.

All three are single aggregations with small mergeable partial states (a HyperLogLog
sketch, per-key counts, a quantile summary), so they cost one pass and a tiny final merge.
"""

from __future__ import annotations

from fractions import Fraction
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import family_key
from strata.operators.segments import TIERINGS, Tiering, _pct_name


def distinct_families_estimate(posts: DataFrame, lg_k: int = 18) -> DataFrame:
    """families: HyperLogLog estimate of the distinct family keys.

    Each task builds a DataSketches HLL sketch with 2^``lg_k`` slots (relative standard error
    about 1.04 / 2^(lg_k/2), 0.2% at 18) and only the sketches are merged; small counts are
    held exactly until the sketch fills.
    """
    sketch = F.hll_sketch_agg(family_key("parentid", "id"), lg_k)
    return posts.agg(F.hll_sketch_estimate(sketch).cast("double").alias("families"))


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01) -> DataFrame:
    """col, share: values holding at least ``min_share`` of all rows (nulls count in the total only).

    Counts per value are combined in each task before the shuffle, so a value holding a third of
    the rows costs one partial count per task; the shares are exact, which is inside any stated
    error bound, and only values at or above the share reach the result.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    per = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    share = (F.col("_n") / total).cast("double")
    return per.select(col, share.alias("share")).filter(F.col("share") >= min_share)


def approx_percentile_cuts(
    counts: DataFrame, tierings: Sequence[Tiering] = TIERINGS, accuracy: int = 10000
) -> DataFrame:
    """metric, cut, value: approximate cuts with rank error at most n / ``accuracy``.

    The cuts at 0 and 1 are the exact minimum and maximum; interior cuts are clamped between
    them so the values never decrease with the fraction.
    """
    aggs = []
    for t in tierings:
        inner = [float(p) for p in t.fractions if 0 < p < 1]
        aggs += [
            F.min(t.column).alias(f"{t.metric}_lo"),
            F.max(t.column).alias(f"{t.metric}_hi"),
            F.percentile_approx(t.column, inner, accuracy).alias(f"{t.metric}_mid"),
        ]
    one = counts.agg(*aggs)
    items = []
    for t in tierings:
        lo, hi = F.col(f"{t.metric}_lo"), F.col(f"{t.metric}_hi")
        k = 0
        for p in t.fractions:
            if p == 0:
                v = lo
            elif p == 1:
                v = hi
            else:
                v = F.least(hi, F.greatest(lo, F.col(f"{t.metric}_mid")[k]))
                k += 1
            items.append(F.struct(F.lit(t.metric).alias("metric"), F.lit(_pct_name(Fraction(p))).alias("cut"),
                                  v.cast("bigint").alias("value")))
    return one.select(F.inline(F.array(*items)))
