"""Jobs: reopened question families and their milestone timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import milestones
from strata.session import new_run_dir
from strata.sources import read_tables

TABLES = ("posthistory", "posts", "posthistorytypes", "posttypes")


def reopened_family_history(spark: SparkSession, root: str) -> DataFrame:
    """All history rows of question families in which some post was reopened."""
    t = read_tables(spark, root, ("posthistory", "posts"))
    return milestones.families_with_event(t["posthistory"], t["posts"])


def _timeline(spark: SparkSession, root: str, single_state: bool, name: str) -> DataFrame:
    t = read_tables(spark, root, TABLES)
    timeline = milestones.reopened_timeline(
        t["posthistory"], t["posts"], t["posthistorytypes"], t["posttypes"], single_state
    )
    path = new_run_dir(spark, name)
    timeline.write.parquet(path)
    return spark.read.parquet(path)


def reopened_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Milestones of each reopened family (state: the set of recent milestone dates); written as a table."""
    return _timeline(spark, root, False, "reopened_timeline")


def reopened_timeline_single_state(spark: SparkSession, root: str) -> DataFrame:
    """The same timeline keeping one last-milestone date per family; written as a table."""
    return _timeline(spark, root, True, "reopened_timeline_single_state")


_FAMILY_ROWS = """
jr AS (
  SELECT CASE WHEN p.parentid > 0 THEN p.parentid ELSE p.id END AS parentid,
         h.creationdate, h.posthistorytypeid, h.postid, p.posttypeid, p.title, p.body, p.owneruserid, p.tags
  FROM posthistory h JOIN posts p ON h.postid = p.id
),
fam AS (SELECT * FROM jr WHERE parentid IN (SELECT parentid FROM jr WHERE posthistorytypeid = 11))
"""

REOPENED_FAMILY_HISTORY_SQL = f"WITH {_FAMILY_ROWS} SELECT * FROM fam"
