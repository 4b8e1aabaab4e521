"""Jobs: the latest last-activity date, exactly and through the creation date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import maxima
from strata.sources import read_table


def max_exact(spark: SparkSession, root: str) -> DataFrame:
    """The true latest posts.lastactivitydate."""
    return maxima.max_exact(read_table(spark, root, "posts"), "lastactivitydate")


def max_by_newest(spark: SparkSession, root: str) -> DataFrame:
    """lastactivitydate of the newest post by creationdate."""
    return maxima.max_by_newest(read_table(spark, root, "posts"), "lastactivitydate", "creationdate")


def latest_version(spark: SparkSession, root: str) -> DataFrame:
    """Per owner, lastactivitydate of the owner's newest post."""
    return maxima.latest_version(read_table(spark, root, "posts"), "owneruserid", "lastactivitydate", "creationdate")


def max_within_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Latest lastactivitydate among posts created within a year of the newest post."""
    return maxima.max_within_backfill(read_table(spark, root, "posts"), "lastactivitydate", "creationdate")


MAX_EXACT_SQL = "SELECT max(lastactivitydate) AS max_lastactivitydate FROM posts"

MAX_BY_NEWEST_SQL = """
SELECT lastactivitydate FROM posts
ORDER BY creationdate DESC NULLS FIRST, lastactivitydate DESC NULLS FIRST LIMIT 1
"""

LATEST_VERSION_SQL = """
SELECT owneruserid, lastactivitydate FROM (
  SELECT owneruserid, lastactivitydate,
         row_number() OVER (PARTITION BY owneruserid
                            ORDER BY creationdate DESC NULLS FIRST, lastactivitydate DESC NULLS FIRST) AS rn
  FROM posts WHERE owneruserid IS NOT NULL
) WHERE rn = 1
"""

MAX_WITHIN_BACKFILL_SQL = """
SELECT max(lastactivitydate) AS max_lastactivitydate FROM posts
WHERE creationdate > (SELECT max(creationdate) FROM posts) - INTERVAL 1 YEAR
"""
