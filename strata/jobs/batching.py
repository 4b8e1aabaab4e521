"""Jobs: family batches at five levels, the largest batch of each, its ranked history and sort size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import batching
from strata.sources import read_tables


def distinct_families(spark: SparkSession, root: str) -> DataFrame:
    """The exact number of distinct question families (a question with its answers)."""
    posts = read_tables(spark, root, ["posts"])["posts"]
    return batching.distinct_families(posts).agg(F.count(F.lit(1)).alias("families"))


def family_batches(spark: SparkSession, root: str) -> DataFrame:
    """Sorted family keys dealt round-robin into buckets at five levels; size and members of each."""
    posts = read_tables(spark, root, ["posts"])["posts"]
    return batching.round_robin_batches(batching.numbered_families(posts))


def largest_batch_per_level(spark: SparkSession, root: str) -> DataFrame:
    """The bucket with the most families at each level (ties to the lowest bucket)."""
    posts = read_tables(spark, root, ["posts"])["posts"]
    return batching.largest_batch_per_level(batching.numbered_families(posts))


def _batch_rows(spark: SparkSession, root: str, post_columns: tuple[str, ...] = ("title", "body")) -> DataFrame:
    t = read_tables(spark, root, ("posthistory", "posts"))
    numbered = batching.numbered_families(t["posts"])
    members = batching.batch_members(numbered, batching.largest_batches(numbered))
    return batching.batch_history(t["posthistory"], batching.with_text_bytes(t["posts"]), members, post_columns)


def batch_ranked_history(spark: SparkSession, root: str) -> DataFrame:
    """History of each level's largest batch, dense-ranked by time within each family."""
    return batching.ranked_history(_batch_rows(spark, root))


def sort_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Bytes each level's largest batch would sort, against a 64 MB budget."""
    return batching.sort_footprint(_batch_rows(spark, root, ("text_bytes",)))


_BATCHES = """
k AS (SELECT DISTINCT CASE WHEN parentid > 0 THEN parentid ELSE id END AS key FROM posts),
r AS (SELECT key, row_number() OVER (ORDER BY key) AS rn FROM k),
lv(grouping, m) AS (VALUES ('G1', 300000), ('G2', 30000), ('G3', 3000), ('G4', 300), ('G5', 150)),
d AS (SELECT lv.grouping, CAST((rn - 1) % m + 1 AS INTEGER) AS bucket, key FROM r, lv),
b AS (SELECT grouping, bucket, CAST(count(*) AS INTEGER) AS parent_count, list(key ORDER BY key) AS parents
      FROM d GROUP BY grouping, bucket),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grouping ORDER BY parent_count DESC, bucket) AS pick
                        FROM b) WHERE pick = 1),
mem AS (SELECT grouping, unnest(parents) AS key FROM best),
rows AS (
  SELECT m.grouping, CASE WHEN p.parentid > 0 THEN p.parentid ELSE p.id END AS parentid, h.creationdate,
         h.posthistorytypeid, p.posttypeid, p.title, p.body
  FROM posthistory h JOIN posts p ON h.postid = p.id
  JOIN mem m ON m.key = CASE WHEN p.parentid > 0 THEN p.parentid ELSE p.id END
)
"""

DISTINCT_FAMILIES_SQL = "SELECT count(DISTINCT CASE WHEN parentid > 0 THEN parentid ELSE id END) AS families FROM posts"

FAMILY_BATCHES_SQL = f"WITH {_BATCHES} SELECT grouping, bucket, parent_count, parents FROM b"

LARGEST_BATCH_PER_LEVEL_SQL = f"WITH {_BATCHES} SELECT grouping, bucket, parent_count, parents FROM best"

BATCH_RANKED_HISTORY_SQL = f"""WITH {_BATCHES}
SELECT grouping, parentid, creationdate, posthistorytypeid, posttypeid, title, body,
       dense_rank() OVER (PARTITION BY grouping, parentid ORDER BY creationdate NULLS LAST) AS rwn
FROM rows
"""

SORT_FOOTPRINT_SQL = f"""WITH {_BATCHES}
SELECT lv.grouping, count(r.grouping) AS rows,
       coalesce(sum(24 + coalesce(strlen(r.title), 0) + coalesce(strlen(r.body), 0)), 0)::BIGINT AS bytes,
       67108864::BIGINT AS budget_bytes,
       coalesce(sum(24 + coalesce(strlen(r.title), 0) + coalesce(strlen(r.body), 0)), 0) > 67108864 AS exceeds
FROM lv LEFT JOIN rows r ON r.grouping = lv.grouping GROUP BY lv.grouping
"""
