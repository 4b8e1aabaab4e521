"""Era archive: posts and their children co-partitioned by the post's last-activity era.

Every child row is stamped with its post's date through one equi-join on the post id
(adaptive execution splits a post that draws a large share of the children) and stored
in that post's era partition. Because parent and children share the era, one era can later be
dropped from every table through the catalog, without reading a single row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import Era, era_label, with_one_row
from strata.operators.erasure import Step, labelled_tables
from strata.session import run_concurrently, written
from strata.sources.forum import ForeignKey


class ArchiveError(ValueError):
    """The archive cannot be built or failed its checks."""


@dataclass(frozen=True)
class ChildSpec:
    """A table stored in its parent's era: ``column`` refers to the parent's id."""

    table: str
    column: str


# The posts children the forum archive co-partitions: comments, votes and links by their
# post, tag entries by their wiki post.
FORUM_CHILDREN = (
    ChildSpec("comments", "postid"),
    ChildSpec("votes", "postid"),
    ChildSpec("postlinks", "postid"),
    ChildSpec("tags", "wikipostid"),
)
FORUM_COPIES = ("users", "badges")
PARENT_DATE = "posts_lastactivitydate"

# Keys of the archive: its children name a post by id and activity date, the post's key there.
ARCHIVE_FKS = (
    *(ForeignKey(c.table, (c.column, PARENT_DATE), "posts", ("id", "lastactivitydate")) for c in FORUM_CHILDREN),
    ForeignKey("posts", "owneruserid", "users"),
    ForeignKey("comments", "userid", "users"),
    ForeignKey("votes", "userid", "users"),
    ForeignKey("badges", "userid", "users"),
)


def era_counts(df: DataFrame, ts: str, eras: Sequence[Era], other: str = "Other") -> DataFrame:
    """era, cnt: rows per era label, 'Other' for dates outside all eras; null dates and empty eras left out."""
    return (
        df.filter(F.col(ts).isNotNull())
        .groupBy(era_label(ts, eras, other).alias("era"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def check_dates(posts: DataFrame, ts: str, eras: Sequence[Era]) -> None:
    inside = F.lit(False)
    for e in eras:
        inside = inside | e.contains(F.col(ts))
    if not posts.select(ts).filter(F.col(ts).isNull() | ~inside).isEmpty():
        raise ArchiveError(f"posts with a null {ts} or one outside every era; nothing was written")


def stage_archive(
    tables: Mapping[str, DataFrame],
    eras: Sequence[Era],
    ts: str = "lastactivitydate",
    parent: str = "posts",
    children: Sequence[ChildSpec] = FORUM_CHILDREN,
) -> dict[str, DataFrame]:
    """The archive's tables as DataFrames with an ``era`` column, exact repeated rows once.

    Children are inner-joined to their parent, so orphans and null keys are left out. Copies
    are removed after the join: exact copies share their key, so the join's partitioning on
    the key already brings them together and the de-duplication needs no shuffle of its own.
    """
    posts = tables[parent].dropDuplicates()
    out = {parent: posts.withColumn("era", era_label(ts, eras))}
    dates = posts.select(F.col("id").alias("_pid"), F.col(ts).alias(PARENT_DATE)).distinct()
    for c in children:
        child = tables[c.table]
        joined = child.join(dates, child[c.column] == dates["_pid"]).drop("_pid").dropDuplicates()
        out[c.table] = joined.withColumn("era", era_label(PARENT_DATE, eras))
    return out


def write_archive(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    eras: Sequence[Era],
    database: str,
    ts: str = "lastactivitydate",
    parent: str = "posts",
    children: Sequence[ChildSpec] = FORUM_CHILDREN,
    copies: Sequence[str] = FORUM_COPIES,
) -> dict[str, DataFrame]:
    """Builds the archive as tables of ``database``, partitioned by era, and returns them read back.

    Fails before writing on a null or out-of-range parent date, and after writing if an id
    repeats across eras or a child is stored outside its parent's era.
    """
    check_dates(tables[parent], ts, eras)
    staged = stage_archive(tables, eras, ts, parent, children)
    writes = [
        (lambda n=name, d=df: d.hint("rebalance", "era").write.partitionBy("era").option("partitionOverwriteMode", "dynamic")
         .saveAsTable(f"{database}.{n}"))
        for name, df in staged.items()
    ] + [(lambda n=name: tables[n].write.saveAsTable(f"{database}.{n}")) for name in copies]
    run_concurrently(writes)
    archive = read_archive(spark, database, [*staged, *copies])
    bad = archive_check(archive, parent, children).filter(
        (F.col("repeated_ids") > 0) | (F.col("misplaced_rows") > 0)
    )
    if not bad.isEmpty():
        raise ArchiveError("archive check failed: repeated ids or children outside their post's era")
    return archive


def copy_check(source: DataFrame, copy: DataFrame) -> DataFrame:
    """source_rows, copy_rows, missing_rows and extra_rows of a copy, rows matched one to one by all columns."""
    sides = source.withColumn("_n", F.lit(1)).unionByName(copy.withColumn("_n", F.lit(-1)))
    rows = sides.groupBy(*source.columns).agg(F.count_if(F.col("_n") == 1).alias("_s"), F.count_if(F.col("_n") == -1).alias("_c"))
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("bigint")
    return rows.agg(
        total(F.col("_s")).alias("source_rows"), total(F.col("_c")).alias("copy_rows"),
        total(F.greatest(F.col("_s") - F.col("_c"), F.lit(0))).alias("missing_rows"),
        total(F.greatest(F.col("_c") - F.col("_s"), F.lit(0))).alias("extra_rows"),
    )


def read_archive(spark: SparkSession, database: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: spark.table(f"{database}.{n}") for n in names}


def archive_counts(
    spark: SparkSession,
    archive: Mapping[str, DataFrame],
    eras: Sequence[str],
    partitioned: Sequence[str],
    copies: Sequence[str] = (),
) -> DataFrame:
    """table_name, era, rows: every partitioned table and era (zeros kept), 'all' for copies."""
    grid = spark.createDataFrame([(t, e) for t in partitioned for e in eras], "table_name string, era string")
    counts = None
    for t in partitioned:
        c = archive[t].groupBy("era").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
        counts = c if counts is None else counts.unionByName(c)
    out = grid.join(counts, ["table_name", "era"], "left").select(
        "table_name", "era", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    for t in copies:
        out = out.unionByName(
            archive[t].agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(t).alias("table_name"), F.lit("all").alias("era"), "rows"
            )
        )
    return out


def archive_check(
    archive: Mapping[str, DataFrame], parent: str = "posts", children: Sequence[ChildSpec] = FORUM_CHILDREN
) -> DataFrame:
    """table_name, repeated_ids, misplaced_rows for the parent and each child table.

    repeated_ids: distinct ids stored more than once across all eras. misplaced_rows: child
    rows whose parent is missing or stored in another era (an anti join on (key, era)).
    Reads only the id, key and era columns.
    """
    def repeated(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
            F.count_if(F.col("n") > 1).alias("repeated_ids")
        )

    placed = archive[parent].select(F.col("id").alias("_pid"), F.col("era").alias("_pera"))
    out = repeated(archive[parent]).select(
        F.lit(parent).alias("table_name"), "repeated_ids", F.lit(0).cast("bigint").alias("misplaced_rows")
    )
    for c in children:
        child = archive[c.table]
        misplaced = child.join(
            placed, (child[c.column] == placed["_pid"]) & (child["era"] == placed["_pera"]), "left_anti"
        ).agg(F.count(F.lit(1)).alias("misplaced_rows"))
        out = out.unionByName(
            with_one_row(repeated(child), misplaced).select(
                F.lit(c.table).alias("table_name"), "repeated_ids", "misplaced_rows"
            )
        )
    return out


def drop_era(
    spark: SparkSession, database: str, era: str, parent: str = "posts", children: Sequence[ChildSpec] = FORUM_CHILDREN
) -> None:
    """Expires ``era`` from every co-partitioned table of the archive in ``database``.

    Children go first, then the parent, so a child is never left without its era's parent
    while the drop is under way. The catalog drops partitions; no row is read.
    """
    for name in [c.table for c in children] + [parent]:
        spark.sql(f"ALTER TABLE {database}.{name} DROP IF EXISTS PARTITION (era = '{era}')")


def replace_eras(spark: SparkSession, table: str, rows: DataFrame, eras: Sequence[str]) -> None:
    """Puts ``rows`` in place of all rows that ``table`` holds in ``eras``; other eras stay as they are.

    ``rows`` must be stored elsewhere already. The new files of all eras are written before any
    old one goes.
    """
    rows.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    filled = {r["era"] for r in rows.select("era").distinct().collect()}
    for era in sorted(set(eras) - filled):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (era = '{era}')")


def erase_from_archive(spark: SparkSession, database: str, archive: Mapping[str, DataFrame], steps: Sequence[Step]) -> dict[str, list[str]]:
    """Applies erasure ``steps`` to the archive in ``database``; returns the eras rewritten per table.

    Only eras that lose rows are written anew. What is to stay of them is stored first, for all
    tables, and only then put in place, in the order of the steps: the erased members go last.
    So an erasure that was interrupted can be run again, and finishes.
    """
    touched, kept = {}, {}
    for name, rows in labelled_tables(archive, steps).items():
        gone, left = rows.filter("_step IS NOT NULL"), rows.filter("_step IS NULL").drop("_step", "_named")
        if "era" in rows.columns:
            touched[name] = sorted(r["era"] for r in gone.select("era").distinct().collect())
            left = left.filter(F.col("era").isin(touched[name]))
        else:
            touched[name] = [] if gone.isEmpty() else ["all"]
        if touched[name]:
            kept[name] = written(left, f"kept_{name}")
    for name in dict.fromkeys(s.table for s in sorted(steps, key=lambda s: -s.depth)):
        if name in kept and "era" in kept[name].columns:
            replace_eras(spark, f"{database}.{name}", kept[name], touched[name])
        elif name in kept:
            kept[name].write.saveAsTable(f"{database}.{name}_kept")
            spark.sql(f"DROP TABLE {database}.{name}")
            spark.sql(f"ALTER TABLE {database}.{name}_kept RENAME TO {database}.{name}")
    return touched
