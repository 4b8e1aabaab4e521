"""Jobs: era histogram, era archive build and check, and partition-level retention."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import five_year_eras
from strata.operators import archive as arc
from strata.operators.erasure import erase_steps
from strata.session import new_database, new_run_dir, written
from strata.sources import read_tables, snapshot_copy

ARCHIVE_ERAS = five_year_eras(2005, 4, 5, "to")
HISTOGRAM_ERAS = five_year_eras(2005, 4, 5, "–")  # labels such as '2005–2010' (en dash)
EXPIRED_ERA = "2005to2010"
PARTITIONED = ("posts", "comments", "votes", "postlinks", "tags")
ALL_TABLES = PARTITIONED + arc.FORUM_COPIES
FIRST_MEMBER, LAST_MEMBER = 1, 10


def era_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per five-year era of lastactivitydate; 'Other' outside the eras; null dates left out."""
    posts = read_tables(spark, root, ["posts"])["posts"]
    return arc.era_counts(posts, "lastactivitydate", HISTOGRAM_ERAS)


def _build(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], str]:
    tables = read_tables(spark, root, ALL_TABLES)
    database = new_database(spark, "era_archive")
    return arc.write_archive(spark, tables, ARCHIVE_ERAS, database), database


def archive_build(spark: SparkSession, root: str) -> DataFrame:
    """Builds the era archive and reports rows per table and era ('all' for the two copies)."""
    archive, _ = _build(spark, root)
    return arc.archive_counts(spark, archive, [e.label for e in ARCHIVE_ERAS], PARTITIONED, arc.FORUM_COPIES)


def retention_drop(spark: SparkSession, root: str) -> DataFrame:
    """Builds the archive, drops the partitions of era 2005to2010, reports the other eras."""
    _, database = _build(spark, root)
    arc.drop_era(spark, database, EXPIRED_ERA)
    after = arc.read_archive(spark, database, PARTITIONED)
    remaining = [e.label for e in ARCHIVE_ERAS if e.label != EXPIRED_ERA]
    return arc.archive_counts(spark, after, remaining, PARTITIONED)


def retention_drop_dangling(spark: SparkSession, root: str) -> DataFrame:
    """Rows left naming a dropped post through references the era does not follow."""
    tables = read_tables(spark, root, PARTITIONED)
    arc.check_dates(tables["posts"], "lastactivitydate", ARCHIVE_ERAS)
    staged = arc.stage_archive(tables, ARCHIVE_ERAS)
    dropped = staged["posts"].filter(F.col("era") == EXPIRED_ERA).select(F.col("id").alias("_k")).distinct()
    kept = {t: df.filter(F.col("era") != EXPIRED_ERA) for t, df in staged.items()}

    def dangling(table: str, col: str) -> DataFrame:
        df = kept[table]
        return df.join(dropped, df[col] == dropped["_k"], "left_semi").agg(
            F.count(F.lit(1)).alias("dangling_rows")
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "dangling_rows")

    out = dangling("postlinks", "relatedpostid")
    for t, c in (("tags", "excerptpostid"), ("posts", "parentid"), ("posts", "acceptedanswerid")):
        out = out.unionByName(dangling(t, c))
    return out


def archive_era_check(spark: SparkSession, root: str) -> DataFrame:
    """Checks the archive as built and again after dropping era 2005to2010."""
    archive, database = _build(spark, root)
    built = arc.archive_check(archive).withColumn("state", F.lit("built"))
    built = spark.createDataFrame(built.collect(), built.schema)  # freeze before the tables change
    arc.drop_era(spark, database, EXPIRED_ERA)
    after = arc.read_archive(spark, database, PARTITIONED)
    dropped = arc.archive_check(after).withColumn("state", F.lit("dropped"))
    return built.unionByName(dropped).select("state", "table_name", "repeated_ids", "misplaced_rows")


def erase_user_archive(spark: SparkSession, root: str) -> DataFrame:
    """Erases members 1 to 10 from the era archive; rows before, removed and after per table and era."""
    archive, database = _build(spark, root)
    eras = [e.label for e in ARCHIVE_ERAS]

    def counts(tables: dict[str, DataFrame], name: str) -> DataFrame:
        return arc.archive_counts(spark, tables, eras, PARTITIONED, arc.FORUM_COPIES).withColumnRenamed("rows", name)

    before = written(counts(archive, "rows_before"), "archive_counts")
    ids = written(archive["users"].filter(F.col("id").between(FIRST_MEMBER, LAST_MEMBER)).select("id").distinct(), "erased_members")
    arc.erase_from_archive(spark, database, archive, erase_steps(archive, arc.ARCHIVE_FKS, "users", ids))
    after = counts(arc.read_archive(spark, database, ALL_TABLES), "rows_after")
    removed = (F.col("rows_before") - F.col("rows_after")).alias("rows_removed")
    return before.join(after, ["table_name", "era"]).select("table_name", "era", "rows_before", removed, "rows_after")


def archive_copies_check(spark: SparkSession, root: str) -> DataFrame:
    """Copies users and badges whole, as the archive does, and compares the copies with their tables."""
    checks = []
    for name, table in read_tables(spark, root, arc.FORUM_COPIES).items():
        copy = snapshot_copy(table, new_run_dir(spark, f"copy_{name}"))
        checks.append(arc.copy_check(table, copy).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, checks)


ARCHIVE_COPIES_CHECK_SQL = """
SELECT 'users' AS table_name, count(*) AS source_rows, count(*) AS copy_rows, 0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows FROM users
UNION ALL SELECT 'badges', count(*), count(*), 0, 0 FROM badges
"""

ERA_COUNTS_SQL = """
SELECT CASE WHEN lastactivitydate >= TIMESTAMP '2005-01-01' AND lastactivitydate < TIMESTAMP '2010-01-01' THEN '2005–2010'
            WHEN lastactivitydate >= TIMESTAMP '2010-01-01' AND lastactivitydate < TIMESTAMP '2015-01-01' THEN '2010–2015'
            WHEN lastactivitydate >= TIMESTAMP '2015-01-01' AND lastactivitydate < TIMESTAMP '2020-01-01' THEN '2015–2020'
            WHEN lastactivitydate >= TIMESTAMP '2020-01-01' AND lastactivitydate < TIMESTAMP '2025-01-01' THEN '2020–2025'
            ELSE 'Other' END AS era,
       count(*) AS cnt
FROM posts WHERE lastactivitydate IS NOT NULL GROUP BY 1
"""

_ERA = """CASE WHEN {c} >= TIMESTAMP '2005-01-01' AND {c} < TIMESTAMP '2010-01-01' THEN '2005to2010'
     WHEN {c} >= TIMESTAMP '2010-01-01' AND {c} < TIMESTAMP '2015-01-01' THEN '2010to2015'
     WHEN {c} >= TIMESTAMP '2015-01-01' AND {c} < TIMESTAMP '2020-01-01' THEN '2015to2020'
     WHEN {c} >= TIMESTAMP '2020-01-01' AND {c} < TIMESTAMP '2025-01-01' THEN '2020to2025' END"""

_STAGED = f"""
dp AS (SELECT DISTINCT * FROM posts),
pd AS (SELECT DISTINCT id, lastactivitydate FROM dp),
staged AS (
  SELECT 'posts' AS table_name, id, parentid AS ref1, acceptedanswerid AS ref2, {_ERA.format(c='lastactivitydate')} AS era FROM dp
  UNION ALL SELECT 'comments', c.id, NULL, NULL, {_ERA.format(c='p.lastactivitydate')}
    FROM (SELECT DISTINCT * FROM comments) c JOIN pd p ON p.id = c.postid
  UNION ALL SELECT 'votes', v.id, NULL, NULL, {_ERA.format(c='p.lastactivitydate')}
    FROM (SELECT DISTINCT * FROM votes) v JOIN pd p ON p.id = v.postid
  UNION ALL SELECT 'postlinks', l.id, l.relatedpostid, NULL, {_ERA.format(c='p.lastactivitydate')}
    FROM (SELECT DISTINCT * FROM postlinks) l JOIN pd p ON p.id = l.postid
  UNION ALL SELECT 'tags', t.id, t.excerptpostid, NULL, {_ERA.format(c='p.lastactivitydate')}
    FROM (SELECT DISTINCT * FROM tags) t JOIN pd p ON p.id = t.wikipostid
),
grid AS (
  SELECT t.table_name, e.era FROM (VALUES ('posts'), ('comments'), ('votes'), ('postlinks'), ('tags')) t(table_name),
    (VALUES ('2005to2010'), ('2010to2015'), ('2015to2020'), ('2020to2025')) e(era)
)
"""

ARCHIVE_BUILD_SQL = f"""WITH {_STAGED}
SELECT g.table_name, g.era, count(s.id) AS rows FROM grid g LEFT JOIN staged s ON s.table_name = g.table_name AND s.era = g.era
GROUP BY g.table_name, g.era
UNION ALL SELECT 'users', 'all', count(*) FROM users
UNION ALL SELECT 'badges', 'all', count(*) FROM badges
"""

ERASE_USER_ARCHIVE_SQL = f"""WITH {_STAGED},
m AS (SELECT id FROM users WHERE id BETWEEN 1 AND 10),
mp AS (SELECT DISTINCT id, lastactivitydate FROM posts WHERE owneruserid IN (SELECT id FROM m)),
gone AS (
  SELECT 'posts' AS table_name, id FROM posts WHERE owneruserid IN (SELECT id FROM m)
  UNION SELECT 'comments', id FROM comments WHERE userid IN (SELECT id FROM m) OR postid IN (SELECT id FROM mp)
  UNION SELECT 'votes', id FROM votes WHERE userid IN (SELECT id FROM m) OR postid IN (SELECT id FROM mp)
  UNION SELECT 'postlinks', id FROM postlinks WHERE postid IN (SELECT id FROM mp)
  UNION SELECT 'tags', id FROM tags WHERE wikipostid IN (SELECT id FROM mp)
),
counted AS (
  SELECT g.table_name, g.era, count(s.id) AS rows_before, count(x.id) AS rows_removed
  FROM grid g LEFT JOIN staged s ON s.table_name = g.table_name AND s.era = g.era
    LEFT JOIN gone x ON x.table_name = s.table_name AND x.id = s.id
  GROUP BY g.table_name, g.era
  UNION ALL SELECT 'users', 'all', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM m)) FROM users
  UNION ALL SELECT 'badges', 'all', count(*), count(*) FILTER (WHERE userid IN (SELECT id FROM m)) FROM badges
)
SELECT *, rows_before - rows_removed AS rows_after FROM counted
"""

RETENTION_DROP_SQL = f"""WITH {_STAGED}
SELECT g.table_name, g.era, count(s.id) AS rows FROM grid g LEFT JOIN staged s ON s.table_name = g.table_name AND s.era = g.era
WHERE g.era <> '2005to2010' GROUP BY g.table_name, g.era
"""

RETENTION_DROP_DANGLING_SQL = f"""WITH {_STAGED},
gone AS (SELECT id FROM staged WHERE table_name = 'posts' AND era = '2005to2010'),
kept AS (SELECT * FROM staged WHERE era <> '2005to2010')
SELECT 'postlinks' AS table_name, 'relatedpostid' AS column_name,
       count(*) FILTER (WHERE table_name = 'postlinks' AND ref1 IN (SELECT id FROM gone)) AS dangling_rows FROM kept
UNION ALL SELECT 'tags', 'excerptpostid', count(*) FILTER (WHERE table_name = 'tags' AND ref1 IN (SELECT id FROM gone)) FROM kept
UNION ALL SELECT 'posts', 'parentid', count(*) FILTER (WHERE table_name = 'posts' AND ref1 IN (SELECT id FROM gone)) FROM kept
UNION ALL SELECT 'posts', 'acceptedanswerid', count(*) FILTER (WHERE table_name = 'posts' AND ref2 IN (SELECT id FROM gone)) FROM kept
"""

ARCHIVE_ERA_CHECK_SQL = """
SELECT s.state, t.table_name, 0::BIGINT AS repeated_ids, 0::BIGINT AS misplaced_rows
FROM (VALUES ('built'), ('dropped')) s(state), (VALUES ('posts'), ('comments'), ('votes'), ('postlinks'), ('tags')) t(table_name)
"""
