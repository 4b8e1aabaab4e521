"""Jobs: key, foreign-key and column-limit checks over the forum tables, and the typed load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import integrity
from strata.operators.archive import FORUM_CHILDREN
from strata.session import new_run_dir, run_concurrently
from strata.sources import FORUM_FKS, FORUM_TABLES, KEYED_TABLES, read_table, read_tables

FK_TABLES = ("users", "posts", "comments", "votes", "badges", "postlinks", "tags")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated ids in each of the eight keyed tables, with how many rows differ."""
    out = None
    for t in KEYED_TABLES:
        v = integrity.key_violations(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*")
        out = v if out is None else out.unionByName(v)
    return out


def composite_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or partly null keys of the era archive's tables and of the history layout."""
    tables = read_tables(spark, root, ("posts", "posthistory", *(c.table for c in FORUM_CHILDREN)))
    dates = tables["posts"].select(F.col("id").alias("_post"), F.col("lastactivitydate").alias("key_date")).distinct()
    keyed = {
        "posthistory": (tables["posthistory"], ["creationdate", "posthistorytypeid", "id"]),
        "posts": (tables["posts"], ["id", "lastactivitydate"]),
    }
    for c in FORUM_CHILDREN:
        child = tables[c.table]
        keyed[c.table] = child.join(dates, child[c.column] == dates["_post"]).drop("_post"), ["id", "key_date"]

    def report(name: str, df: DataFrame, key: list[str]) -> DataFrame:
        kind = F.col("posthistorytypeid") if "posthistorytypeid" in key else F.lit(None)
        date = next(k for k in key if k.endswith("date"))
        return integrity.composite_key_violations(df, key).select(
            F.lit(name).alias("table_name"), F.col("id").cast("bigint").alias("id"), F.col(date).alias("key_date"),
            kind.cast("int").alias("posthistorytypeid"), "null_parts", "rows", "distinct_rows",
        )

    return reduce(DataFrame.unionByName, (report(name, *table) for name, table in keyed.items()))


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and keys for each of the ten declared foreign keys."""
    return integrity.fk_orphans(read_tables(spark, root, FK_TABLES), FORUM_FKS)


def column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Not-null and length-limit breaches for every constrained column."""
    out = None
    for t in KEYED_TABLES:
        v = integrity.column_violations(read_table(spark, root, t), FORUM_TABLES[t])
        out = v if out is None else out.unionByName(v)
    return out


def forum_typed_load(spark: SparkSession, root: str) -> DataFrame:
    """Loads the eight tables with declared types into clean tables and a quarantine."""
    out_dir = new_run_dir(spark, "typed_load")
    loads = run_concurrently([
        (lambda t=t: integrity.typed_load(spark, read_table(spark, root, t), FORUM_TABLES[t], out_dir))
        for t in KEYED_TABLES
    ])
    out = loads[0]
    for r in loads[1:]:
        out = out.unionByName(r)
    return out


def _all_cols(t: str) -> str:
    return ", ".join(FORUM_TABLES[t].names)


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, c.id, c.rows, d.distinct_rows FROM
  (SELECT id, count(*) AS rows FROM {t} GROUP BY id HAVING count(*) > 1 OR id IS NULL) c
  JOIN (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {t}) GROUP BY id) d
  ON c.id IS NOT DISTINCT FROM d.id"""
    for t in KEYED_TABLES
)

_COMPOSITE_KEYS = {
    "posthistory": ("creationdate", "posthistorytypeid", "SELECT * FROM posthistory"),
    "posts": ("lastactivitydate", "NULL", "SELECT * FROM posts"),
    **{c.table: ("key_date", "NULL", f"SELECT c.*, p.lastactivitydate AS key_date FROM {c.table} c "
                                     f"JOIN (SELECT DISTINCT id, lastactivitydate FROM posts) p ON p.id = c.{c.column}")
       for c in FORUM_CHILDREN},
}

COMPOSITE_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, id, {date} AS key_date, {kind}::INT AS posthistorytypeid,
  (id IS NULL)::INT + ({date} IS NULL)::INT{" + (posthistorytypeid IS NULL)::INT" if t == "posthistory" else ""} AS null_parts,
  sum(n)::BIGINT AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM ({rows}) GROUP BY ALL) GROUP BY ALL HAVING sum(n) > 1 OR null_parts > 0"""
    for t, (date, kind, rows) in _COMPOSITE_KEYS.items()
)

FK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column, '{fk.parent}' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT c.{fk.column}) AS orphan_keys
  FROM {fk.child} c WHERE c.{fk.column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"""
    for fk in FORUM_FKS
)

COLUMN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c.name}' AS column_name,
  {f"count(*) FILTER (WHERE {c.name} IS NULL)" if c.not_null else "0::BIGINT"} AS null_rows,
  {f"count(*) FILTER (WHERE length({c.name}) > {c.max_len})" if c.max_len else "0::BIGINT"} AS too_long_rows
  FROM {t}"""
    for t in KEYED_TABLES
    for c in FORUM_TABLES[t].columns
    if c.not_null or c.max_len
)


def _problem_sql(t: str) -> str:
    parts = []
    for c in FORUM_TABLES[t].columns:
        if c.not_null:
            parts.append(f"{c.name} IS NULL")
        if c.max_len:
            parts.append(f"coalesce(length({c.name}) > {c.max_len}, false)")
    return " OR ".join(parts)


FORUM_TYPED_LOAD_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH d AS (SELECT id FROM (SELECT DISTINCT * FROM {t}) GROUP BY id HAVING count(*) > 1),
  f AS (SELECT {_all_cols(t)}, ({_problem_sql(t)} OR id IN (SELECT id FROM d)) AS bad FROM {t})
  SELECT '{t}' AS table_name, count(*) AS rows_read,
    (SELECT count(*) FROM (SELECT DISTINCT {_all_cols(t)} FROM f WHERE NOT bad)) AS rows_loaded,
    count(*) FILTER (WHERE bad) AS rows_quarantined,
    count(*) FILTER (WHERE NOT bad) - (SELECT count(*) FROM (SELECT DISTINCT {_all_cols(t)} FROM f WHERE NOT bad)) AS rows_repeated
  FROM f)"""
    for t in KEYED_TABLES
)
