"""Jobs: erasing members 1 to 10 along the declared keys, and deleting posts by date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import ntz
from strata.operators import erasure
from strata.session import new_run_dir, run_concurrently
from strata.sources import FORUM_FKS, ForeignKey, read_tables

ERASE_TABLES = ("users", "posts", "comments", "votes", "badges", "postlinks", "tags")
FIRST_MEMBER, LAST_MEMBER = 1, 10


def _member_erasure(spark: SparkSession, root: str):
    tables = read_tables(spark, root, ERASE_TABLES)
    ids = tables["users"].filter(F.col("id").between(FIRST_MEMBER, LAST_MEMBER)).select(F.col("id").alias("k"))
    steps = erasure.erase_steps(tables, FORUM_FKS, "users", ids)
    return tables, ids, steps


def erase_user_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows each of the eleven erasure steps would remove; nothing is changed."""
    tables, _, steps = _member_erasure(spark, root)
    return erasure.dry_run(tables, steps)


def erase_user_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every removed row with its first step, key path and depth."""
    tables, _, steps = _member_erasure(spark, root)
    return erasure.removed_rows(tables, steps)


def erase_user_apply(spark: SparkSession, root: str) -> DataFrame:
    """Writes the surviving rows of all seven tables to a new folder; per table before, removed, after."""
    tables, _, steps = _member_erasure(spark, root)
    return erasure.write_survivors(spark, tables, steps, new_run_dir(spark, "erase_user"))


def erase_user_history(spark: SparkSession, root: str) -> DataFrame:
    """Erases the members with their own post history, and counts others' revisions left without a post."""
    tables = read_tables(spark, root, (*ERASE_TABLES, "posthistory"))
    ids = tables["users"].filter(F.col("id").between(FIRST_MEMBER, LAST_MEMBER)).select("id").distinct()
    keys = (*FORUM_FKS, ForeignKey("posthistory", "postid", "posts"), ForeignKey("posthistory", "userid", "users"))
    steps = erasure.erase_steps(tables, keys, "users", ids, owners={"posthistory": "userid"})
    out = new_run_dir(spark, "erase_user_history")
    report = erasure.write_survivors(spark, tables, steps, out)
    kept = {t: spark.read.schema(df.schema).parquet(f"{out}/{t}") for t, df in tables.items()}
    return report.join(erasure.orphaned_rows(kept, steps), "table_name")


def erase_user_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Surviving rows that still name an erased member or a removed post through undeclared keys."""
    tables, ids, steps = _member_erasure(spark, root)
    history = read_tables(spark, root, ["posthistory"])["posthistory"]
    removed_posts = tables["posts"].join(ids.withColumnRenamed("k", "owneruserid"), "owneruserid", "left_semi") \
        .select(F.col("id").alias("k")).distinct()
    surviving_posts = erasure.survivors(tables, steps)["posts"]

    def naming(df: DataFrame, col: str, keys: DataFrame, table: str) -> DataFrame:
        hits = df.join(keys.withColumnRenamed("k", col), col, "left_semi")
        return hits.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "rows"
        )

    parts = [
        naming(surviving_posts, "parentid", removed_posts, "posts"),
        naming(surviving_posts, "acceptedanswerid", removed_posts, "posts"),
        naming(surviving_posts, "lasteditoruserid", ids, "posts"),
        naming(history, "postid", removed_posts, "posthistory"),
        naming(history, "userid", ids, "posthistory"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erase_user_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows per declared key before and after erasing the members; none are new."""
    tables, _, steps = _member_erasure(spark, root)
    return erasure.orphan_check(tables, steps, FORUM_FKS)


RETENTION_ORDER = (
    ("comments", "postid"), ("votes", "postid"), ("postlinks", "postid"), ("postlinks", "relatedpostid"),
    ("tags", "wikipostid"), ("tags", "excerptpostid"), ("posts", "id"),
)


def retention_delete(spark: SparkSession, root: str) -> DataFrame:
    """Deletes posts last active in 2005-2009 and every row naming them; writes the survivors."""
    tables = read_tables(spark, root, ("posts", "comments", "votes", "postlinks", "tags"))
    la = F.col("lastactivitydate")
    expired = tables["posts"].filter((la >= ntz("2005-01-01 00:00:00")) & (la < ntz("2010-01-01 00:00:00"))) \
        .select(F.col("id").alias("k")).distinct()
    steps = erasure.explicit_steps(expired, RETENTION_ORDER)
    out = new_run_dir(spark, "retention_delete")
    run_concurrently([(lambda t=t, df=df: df.write.parquet(f"{out}/{t}"))
                      for t, df in erasure.survivors(tables, steps).items()])
    counts = erasure.dry_run(tables, steps)
    return counts.select("step", "table_name", "column_name", F.col("rows").alias("rows_removed"))


_MEMBER_LABELS = """
m AS (SELECT id FROM users WHERE id BETWEEN 1 AND 10),
mp AS (SELECT id FROM posts WHERE owneruserid IN (SELECT id FROM m)),
lab AS (
  SELECT 'comments' AS table_name, id, CASE WHEN postid IN (SELECT id FROM mp) THEN 1
                                             WHEN userid IN (SELECT id FROM m) THEN 8 END AS step FROM comments
  UNION ALL SELECT 'postlinks', id, CASE WHEN postid IN (SELECT id FROM mp) THEN 2
                                         WHEN relatedpostid IN (SELECT id FROM mp) THEN 3 END FROM postlinks
  UNION ALL SELECT 'tags', id, CASE WHEN excerptpostid IN (SELECT id FROM mp) THEN 4
                                    WHEN wikipostid IN (SELECT id FROM mp) THEN 5 END FROM tags
  UNION ALL SELECT 'votes', id, CASE WHEN postid IN (SELECT id FROM mp) THEN 6
                                     WHEN userid IN (SELECT id FROM m) THEN 10 END FROM votes
  UNION ALL SELECT 'badges', id, CASE WHEN userid IN (SELECT id FROM m) THEN 7 END FROM badges
  UNION ALL SELECT 'posts', id, CASE WHEN owneruserid IN (SELECT id FROM m) THEN 9 END FROM posts
  UNION ALL SELECT 'users', id, CASE WHEN id IN (SELECT id FROM m) THEN 11 END FROM users
),
steps(step, level, table_name, column_name, path, depth) AS (VALUES
  (1, 4, 'comments', 'postid', 'comments.postid>posts.owneruserid>users.id', 2),
  (2, 4, 'postlinks', 'postid', 'postlinks.postid>posts.owneruserid>users.id', 2),
  (3, 4, 'postlinks', 'relatedpostid', 'postlinks.relatedpostid>posts.owneruserid>users.id', 2),
  (4, 4, 'tags', 'excerptpostid', 'tags.excerptpostid>posts.owneruserid>users.id', 2),
  (5, 4, 'tags', 'wikipostid', 'tags.wikipostid>posts.owneruserid>users.id', 2),
  (6, 4, 'votes', 'postid', 'votes.postid>posts.owneruserid>users.id', 2),
  (7, 3, 'badges', 'userid', 'badges.userid>users.id', 1),
  (8, 3, 'comments', 'userid', 'comments.userid>users.id', 1),
  (9, 3, 'posts', 'owneruserid', 'posts.owneruserid>users.id', 1),
  (10, 3, 'votes', 'userid', 'votes.userid>users.id', 1),
  (11, 1, 'users', 'id', 'users.id', 0)
)
"""

ERASE_USER_DRY_RUN_SQL = f"""WITH {_MEMBER_LABELS}
SELECT s.step, s.level, s.table_name, s.column_name, count(l.step) AS rows
FROM steps s LEFT JOIN lab l ON l.step = s.step
GROUP BY s.step, s.level, s.table_name, s.column_name
"""

ERASE_USER_ROWS_SQL = f"""WITH {_MEMBER_LABELS}
SELECT DISTINCT l.table_name, l.id, l.step, s.path, s.depth FROM lab l JOIN steps s ON s.step = l.step
"""

ERASE_USER_APPLY_SQL = f"""WITH {_MEMBER_LABELS}
SELECT table_name, count(*) AS rows_before, count(step) AS rows_removed, count(*) - count(step) AS rows_after
FROM lab GROUP BY table_name
"""

ERASE_USER_HISTORY_SQL = f"""WITH {_MEMBER_LABELS},
history AS (
  SELECT coalesce(userid IN (SELECT id FROM m), false) AS own, coalesce(postid IN (SELECT id FROM mp), false) AS lost FROM posthistory
)
SELECT table_name, count(*) AS rows_before, count(step) AS rows_removed, count(*) - count(step) AS rows_after, 0 AS rows_orphaned
FROM lab GROUP BY table_name
UNION ALL SELECT 'posthistory', count(*), count(*) FILTER (WHERE own), count(*) FILTER (WHERE NOT own),
  count(*) FILTER (WHERE lost AND NOT own) FROM history
"""

ERASE_USER_LEFTOVERS_SQL = f"""WITH {_MEMBER_LABELS},
kept AS (SELECT * FROM posts WHERE owneruserid IS NULL OR owneruserid NOT IN (SELECT id FROM m))
SELECT 'posts' AS table_name, 'parentid' AS column_name, count(*) AS rows FROM kept WHERE parentid IN (SELECT id FROM mp)
UNION ALL SELECT 'posts', 'acceptedanswerid', count(*) FROM kept WHERE acceptedanswerid IN (SELECT id FROM mp)
UNION ALL SELECT 'posts', 'lasteditoruserid', count(*) FROM kept WHERE lasteditoruserid IN (SELECT id FROM m)
UNION ALL SELECT 'posthistory', 'postid', count(*) FROM posthistory WHERE postid IN (SELECT id FROM mp)
UNION ALL SELECT 'posthistory', 'userid', count(*) FROM posthistory WHERE userid IN (SELECT id FROM m)
"""

RETENTION_DELETE_SQL = """
WITH x AS (SELECT id FROM posts WHERE lastactivitydate >= TIMESTAMP '2005-01-01' AND lastactivitydate < TIMESTAMP '2010-01-01'),
lab AS (
  SELECT CASE WHEN postid IN (SELECT id FROM x) THEN 1 END AS step FROM comments
  UNION ALL SELECT CASE WHEN postid IN (SELECT id FROM x) THEN 2 END FROM votes
  UNION ALL SELECT CASE WHEN postid IN (SELECT id FROM x) THEN 3
                        WHEN relatedpostid IN (SELECT id FROM x) THEN 4 END FROM postlinks
  UNION ALL SELECT CASE WHEN wikipostid IN (SELECT id FROM x) THEN 5
                        WHEN excerptpostid IN (SELECT id FROM x) THEN 6 END FROM tags
  UNION ALL SELECT CASE WHEN id IN (SELECT id FROM x) THEN 7 END FROM posts
),
steps(step, table_name, column_name) AS (VALUES
  (1, 'comments', 'postid'), (2, 'votes', 'postid'), (3, 'postlinks', 'postid'), (4, 'postlinks', 'relatedpostid'),
  (5, 'tags', 'wikipostid'), (6, 'tags', 'excerptpostid'), (7, 'posts', 'id'))
SELECT s.step, s.table_name, s.column_name, count(l.step) AS rows_removed
FROM steps s LEFT JOIN lab l ON l.step = s.step GROUP BY s.step, s.table_name, s.column_name
"""

_KEPT = "SELECT * FROM {t} WHERE id NOT IN (SELECT id FROM lab WHERE table_name = '{t}' AND step IS NOT NULL)"

ERASE_USER_ORPHAN_CHECK_SQL = f"WITH {_MEMBER_LABELS}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{k.child}' AS child_table, '{k.column}' AS child_column, '{k.parent}' AS parent_table,
  (SELECT count(*) FROM {k.child} WHERE {k.column} NOT IN (SELECT id FROM {k.parent})) AS orphans_before,
  (SELECT count(*) FROM ({_KEPT.format(t=k.child)}) WHERE {k.column} NOT IN (SELECT id FROM ({_KEPT.format(t=k.parent)}))) AS orphans_after,
  (SELECT count(*) FROM ({_KEPT.format(t=k.child)})
   WHERE {k.column} IN (SELECT id FROM lab WHERE table_name = '{k.parent}' AND step IS NOT NULL)) AS new_orphans"""
    for k in FORUM_FKS
)
