"""Integrity checks and guarded loads: keys, foreign keys, column limits, typed loads, appends, ids.

Parquet enforces no key, so each constraint is a query. Checks first find offending key
values from the key column alone (a narrow shuffle), and only then look at whole rows of
those keys, so wide text columns are shuffled only for the few rows that need it.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import with_one_row
from strata.functions.sequences import global_row_number
from strata.session import written
from strata.sources.forum import ForeignKey, TableSpec, typed_scan

#: Up to this many repeated keys are sent to every executor: a few dozen megabytes.
BROADCAST_KEYS = 1_000_000


def composite_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``key`` columns, null_parts, rows and distinct_rows of every key that is repeated or null in part.

    Keys are the same when all parts are equal or both null. null_parts counts a key's nulls, and
    distinct_rows the different rows among those holding it (1 means exact copies).
    """
    def same(a: DataFrame, b: DataFrame) -> Column:
        return reduce(Column.__and__, (a[x].eqNullSafe(b[y]) for x, y in zip(key, b.columns)))

    nulls = reduce(Column.__add__, (F.col(k).isNull().cast("int") for k in key))
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).withColumn("null_parts", nulls)
    bad = counts.filter((F.col("rows") > 1) | (F.col("null_parts") > 0))
    names = [f"_key{i}" for i in range(len(key))]
    offenders = df.join(keys := bad.select(*key).toDF(*names), same(df, keys), "left_semi")
    distinct = offenders.groupBy(*key).agg(F.count_distinct(F.struct(*df.columns)).alias("distinct_rows")).toDF(*names, "distinct_rows")
    return bad.join(distinct, same(bad, distinct)).select(*key, "null_parts", "rows", "distinct_rows")


def key_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """id, rows, distinct_rows for every key value held by several rows, and one row for null keys."""
    return composite_key_violations(df, [key]).select(F.col(key).cast("bigint").alias("id"), "rows", "distinct_rows")


def fk_orphans(tables: Mapping[str, DataFrame], fks: Sequence[ForeignKey]) -> DataFrame:
    """child_table, child_column, parent_table, orphan_rows, orphan_keys for every foreign key.

    An orphan is a child row whose non-null key has no parent row (anti join on the key).
    """
    out = None
    for fk in fks:
        child = tables[fk.child].select(F.col(fk.column).alias("_k")).filter(F.col("_k").isNotNull())
        parent = tables[fk.parent].select(F.col(fk.parent_column).alias("_k"))
        orphans = child.join(parent, "_k", "left_anti").agg(
            F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_k").alias("orphan_keys")
        )
        row = orphans.select(
            F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("child_column"),
            F.lit(fk.parent).alias("parent_table"), "orphan_rows", "orphan_keys",
        )
        out = row if out is None else out.unionByName(row)
    return out


def constrained_columns(spec: TableSpec) -> list:
    return [c for c in spec.columns if c.not_null or c.max_len is not None]


def column_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """table_name, column_name, null_rows, too_long_rows per constrained column, in one aggregation.

    Lengths are in characters (code points), white space included.
    """
    cols = constrained_columns(spec)
    aggs = []
    for i, c in enumerate(cols):
        nulls = F.count_if(F.col(c.name).isNull()) if c.not_null else F.lit(0).cast("bigint")
        longs = F.count_if(F.length(c.name) > c.max_len) if c.max_len is not None else F.lit(0).cast("bigint")
        aggs += [nulls.alias(f"_n{i}"), longs.alias(f"_l{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(spec.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                 F.col(f"_n{i}").alias("null_rows"), F.col(f"_l{i}").alias("too_long_rows"))
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(rows))


def row_problems(spec: TableSpec) -> Column:
    """Array of reasons a typed row breaks its declaration (empty when it is fine)."""
    reasons = []
    for c in spec.columns:
        if c.not_null:
            reasons.append(F.when(F.col(c.name).isNull(), F.lit(f"null {c.name}")))
        if c.max_len is not None:
            reasons.append(F.when(F.length(c.name) > c.max_len, F.lit(f"{c.name} longer than {c.max_len}")))
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` no other row has, and the different rows of every repeated key with their number, ``_copies``.

    Rows with a null key are among the first. Repeated keys are found from the key column alone and,
    unless there are very many, sent to the rows, so that only rows with a repeated key are shuffled.
    """
    repeated = written(df.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key), "repeated-keys")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    copies = df.join(repeated, key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return df.join(repeated, key, "left_anti"), written(copies, "repeated-rows")


def typed_load(spark: SparkSession, raw: DataFrame, spec: TableSpec, out: str) -> DataFrame:
    """Loads one raw table with its declared types, setting bad rows aside.

    A row is bad if it breaks a not-null or length rule, or if another row has the same key
    but differs in some column. Good rows repeated exactly load once. Writes the good rows to
    ``out/clean/<table>`` and the bad ones, with their reasons, to ``out/quarantine/<table>``.
    Returns table_name, rows_read, rows_loaded, rows_quarantined, rows_repeated.
    """
    typed = typed_scan(raw, spec)
    alone, copies = split_repeated(typed, spec.key[0])
    conflicting = copies.groupBy(spec.key[0]).count().filter("count > 1").select(
        spec.key[0], F.array(F.lit("rows with this id differ")).alias("_conflict")
    )
    several = copies.join(conflicting, spec.key[0], "left")
    none = F.array().cast("array<string>")
    checked = alone.withColumns({"_copies": F.lit(1).cast("bigint"), "_reasons": row_problems(spec)}).unionByName(
        several.withColumn("_reasons", F.concat(row_problems(spec), F.coalesce("_conflict", none))).drop("_conflict")
    )
    good = checked.filter(F.size("_reasons") == 0).select(*typed.columns)
    each_copy = checked.filter(F.size("_reasons") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    bad = each_copy.select(F.lit(spec.name).alias("table_name"), *typed.columns, F.concat_ws("; ", "_reasons").alias("reason"))
    clean_path, quarantine_path = f"{out}/clean/{spec.name}", f"{out}/quarantine/{spec.name}"
    good.write.parquet(clean_path)
    bad.write.parquet(quarantine_path)
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
    loaded = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("rows_loaded"))
    quarantined = spark.read.parquet(quarantine_path).agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return with_one_row(with_one_row(read, loaded), quarantined).select(
        F.lit(spec.name).alias("table_name"), "rows_read", "rows_loaded", "rows_quarantined",
        (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_quarantined")).alias("rows_repeated"),
    )


def append_unique(spark: SparkSession, target_path: str, batch: DataFrame, key: str = "id") -> DataFrame:
    """Appends ``batch`` to the table at ``target_path`` only if no key repeats in it or exists there.

    Returns batch_rows, repeated_ids, existing_ids, accepted, target_rows_after. The checks are
    computed and collected (one row) before anything is appended; a rejected batch changes nothing.
    A null key counts as repeated when two batch rows hold it, and never as existing.
    """
    target = spark.read.parquet(target_path)
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("batch_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_ids"),
    )
    existing = per_key.filter(F.col(key).isNotNull()).join(target.select(key), key, "left_semi").agg(
        F.count(F.lit(1)).alias("existing_ids")
    )
    s = with_one_row(stats, existing).first()
    accepted = s["repeated_ids"] == 0 and s["existing_ids"] == 0
    if accepted:
        batch.write.mode("append").parquet(target_path)
    after = spark.read.parquet(target_path).count()
    return spark.createDataFrame(
        [(s["batch_rows"], s["repeated_ids"], s["existing_ids"], accepted, after)],
        "batch_rows bigint, repeated_ids bigint, existing_ids bigint, accepted boolean, target_rows_after bigint",
    )


def assign_ids(stored: DataFrame, new: DataFrame, order: Sequence[str], key: str = "id") -> DataFrame:
    """old_id, new_id: new rows numbered M+1, M+2, ... by ``order`` then the old key, M the largest
    stored key (0 if none).

    Exact copies among the new rows get one number. The numbering is global without a
    single-task window (see ``global_row_number``); M is one scalar subquery.
    """
    top = stored.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
    by = [c for c in order if c != key]
    distinct_new = new.dropDuplicates()
    numbered = global_row_number(distinct_new.select(*by, F.col(key).alias("_old")), [*by, "_old"])
    return numbered.select(F.col("_old").cast("bigint").alias("old_id"), (top + F.col("rn")).alias("new_id"))
