"""Jobs: history type counts, creation-range counts and bucket plans, and the two layouts.

A layout is stored below the shared checkpoint root when a job first needs it. Later jobs read
it from there until the table it was made of changes. Reports come from what is read back.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import five_year_eras
from strata.operators import layouts as lay
from strata.session import stored_once
from strata.sources import read_table

ERAS = five_year_eras(2005, 4, 5, "to")
MAJOR_TYPES = (1, 2, 3, 5)
# Hash buckets per creation era of posts, sized to the volume each era holds.
POST_MODULI = {"2005to2010": 2, "2010to2015": 10, "2015to2020": 10, "2020to2025": 5}


def history_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Post-history rows per history type (null type is one group)."""
    return lay.value_distribution(read_table(spark, root, "posthistory"), "posthistorytypeid")


def history_major_minor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows for the major types 1, 2, 3, 5 and one 'def' group for the other non-null types."""
    return lay.major_minor_counts(read_table(spark, root, "posthistory"), "posthistorytypeid", MAJOR_TYPES)


def post_range_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per five-year creation range, empty ranges at 0."""
    return lay.range_counts(read_table(spark, root, "posts"), "creationdate", ERAS)


def bucket_plan(spark: SparkSession, root: str) -> DataFrame:
    """Hash-bucket count per creation range for 2,500,000 rows per bucket."""
    return lay.bucket_plan(read_table(spark, root, "posts"), "creationdate", ERAS, 2_500_000)


def _stored_range_list(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    history = read_table(spark, root, "posthistory")
    write = partial(lay.write_range_list, history, "creationdate", ERAS, "posthistorytypeid", MAJOR_TYPES)
    path = stored_once(history, "history_range_list", write)
    return history, lay.read_range_list(spark, path, history.schema)


def history_range_list_layout(spark: SparkSession, root: str) -> DataFrame:
    """Writes posthistory by creation era, then major type; rows per leaf, all twenty leaves."""
    _, layout = _stored_range_list(spark, root)
    return lay.leaf_counts(layout, lay.range_list_leaves(spark, ERAS, MAJOR_TYPES), ["era", "grp"])


def history_range_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history rows created in 2010-2014, read from one leaf of the range-list layout."""
    _, layout = _stored_range_list(spark, root)
    return lay.scan_range_list(
        layout, "creationdate", ERAS, "posthistorytypeid", MAJOR_TYPES,
        "2010-01-01 00:00:00", "2015-01-01 00:00:00", [2],
    )


def _stored_range_hash(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    posts = read_table(spark, root, "posts")
    path = stored_once(
        posts, "posts_range_hash", partial(lay.write_range_hash, posts, "creationdate", ERAS, "owneruserid", POST_MODULI)
    )
    return lay.read_range_hash(spark, path, posts.schema), path


def posts_range_hash_layout(spark: SparkSession, root: str) -> DataFrame:
    """Writes posts by creation era, then owner bucket; per era its modulus, rows and owners."""
    layout, path = _stored_range_hash(spark, root)
    per_era = layout.groupBy("era").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("owneruserid").alias("owners")
    )
    return lay.read_moduli(spark, path).join(per_era, "era", "left").select(
        "era", "modulus",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("owners", F.lit(0)).cast("bigint").alias("owners"),
    )


def posts_range_hash_scan(spark: SparkSession, root: str) -> DataFrame:
    """Posts of owner 1 created in 2010-2014, read from one bucket of one era."""
    layout, path = _stored_range_hash(spark, root)
    moduli = {r["era"]: r["modulus"] for r in lay.read_moduli(spark, path).collect()}
    rows = lay.scan_range_hash(
        layout, moduli, "creationdate", ERAS, "owneruserid",
        "2010-01-01 00:00:00", "2015-01-01 00:00:00", [1],
    )
    return rows.select("id", "posttypeid", "parentid", "creationdate", "lastactivitydate", "score", "owneruserid", "title")


HISTORY_TYPE_DISTRIBUTION_SQL = "SELECT posthistorytypeid, count(*) AS rows FROM posthistory GROUP BY 1"

HISTORY_MAJOR_MINOR_COUNTS_SQL = """
SELECT g.grp, count(h.posthistorytypeid) AS rows
FROM (VALUES ('1'), ('2'), ('3'), ('5'), ('def')) g(grp)
LEFT JOIN posthistory h
  ON g.grp = CASE WHEN h.posthistorytypeid IN (1, 2, 3, 5) THEN CAST(h.posthistorytypeid AS VARCHAR) ELSE 'def' END
 AND h.posthistorytypeid IS NOT NULL
GROUP BY g.grp
"""

POST_RANGE_COUNTS_SQL = """
SELECT r.range_start, count(p.id) AS rows
FROM (SELECT TIMESTAMP '2005-01-01' + INTERVAL (5 * i) YEAR AS range_start FROM range(4) t(i)) r
LEFT JOIN posts p ON p.creationdate >= r.range_start AND p.creationdate < r.range_start + INTERVAL 5 YEAR
GROUP BY r.range_start
"""

BUCKET_PLAN_SQL = f"""
SELECT range_start, rows, CAST(greatest(1, ceil(rows / 2500000)) AS INTEGER) AS modulus
FROM ({POST_RANGE_COUNTS_SQL})
"""

_HISTORY_ERA = """
CASE WHEN creationdate >= TIMESTAMP '2005-01-01' AND creationdate < TIMESTAMP '2010-01-01' THEN '2005to2010'
     WHEN creationdate >= TIMESTAMP '2010-01-01' AND creationdate < TIMESTAMP '2015-01-01' THEN '2010to2015'
     WHEN creationdate >= TIMESTAMP '2015-01-01' AND creationdate < TIMESTAMP '2020-01-01' THEN '2015to2020'
     WHEN creationdate >= TIMESTAMP '2020-01-01' AND creationdate < TIMESTAMP '2025-01-01' THEN '2020to2025' END
"""

HISTORY_RANGE_LIST_LAYOUT_SQL = f"""
WITH leaves AS (
  SELECT e.era, g.grp FROM (VALUES ('2005to2010'), ('2010to2015'), ('2015to2020'), ('2020to2025')) e(era),
                          (VALUES ('1'), ('2'), ('3'), ('5'), ('def')) g(grp)
), placed AS (
  SELECT {_HISTORY_ERA} AS era,
         CASE WHEN posthistorytypeid IN (1, 2, 3, 5) THEN CAST(posthistorytypeid AS VARCHAR) ELSE 'def' END AS grp
  FROM posthistory
)
SELECT l.era, l.grp, count(p.era) AS rows FROM leaves l LEFT JOIN placed p ON p.era = l.era AND p.grp = l.grp
GROUP BY l.era, l.grp
"""

HISTORY_RANGE_LIST_SCAN_SQL = """
SELECT * FROM posthistory
WHERE creationdate >= TIMESTAMP '2010-01-01' AND creationdate < TIMESTAMP '2015-01-01' AND posthistorytypeid = 2
"""

POSTS_RANGE_HASH_LAYOUT_SQL = f"""
WITH m(era, modulus) AS (VALUES ('2005to2010', 2), ('2010to2015', 10), ('2015to2020', 10), ('2020to2025', 5)),
placed AS (SELECT {_HISTORY_ERA} AS era, owneruserid FROM posts)
SELECT m.era, m.modulus, count(p.era) AS rows, count(DISTINCT p.owneruserid) AS owners
FROM m LEFT JOIN placed p ON p.era = m.era GROUP BY m.era, m.modulus
"""

POSTS_RANGE_HASH_SCAN_SQL = """
SELECT id, posttypeid, parentid, creationdate, lastactivitydate, score, owneruserid, title FROM posts
WHERE owneruserid = 1 AND creationdate >= TIMESTAMP '2010-01-01' AND creationdate < TIMESTAMP '2015-01-01'
"""
