"""Jobs: estimates used to plan layouts and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import segments, sketches
from strata.sources import read_table


def history_heavy_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Users who wrote at least 1% of all post-history rows, with their share."""
    return sketches.heavy_hitters(read_table(spark, root, "posthistory"), "userid", 0.01)


def distinct_families_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct question families."""
    return sketches.distinct_families_estimate(read_table(spark, root, "posts"))


def engagement_percentile_cuts_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentile cuts of votes and comments per cohort answer."""
    counts = segments.cohort_counts(read_table(spark, root, "posts"), read_table(spark, root, "votes"),
                                    read_table(spark, root, "comments"))
    return sketches.approx_percentile_cuts(counts)
