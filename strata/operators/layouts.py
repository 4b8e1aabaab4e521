"""Two-level storage layouts: era ranges, then a list of major values or a hash of a key.

Writes use ``partitionBy`` so that each leaf is a folder; a reader that filters on the
derived ``era`` / ``grp`` / ``bucket`` columns opens only matching leaves (Spark prunes on
partition columns only, so the scans add those filters beside the original predicates).
Before writing, rows are rebalanced on the partition columns: adaptive execution splits a
leaf that holds a large share of the rows over several tasks and merges small ones, so
file sizes stay even under skew.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import Era, era_label, labelled_counts, ntz


class LayoutError(ValueError):
    """Raised before anything is written when rows cannot be placed in the layout."""


def value_distribution(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Rows per distinct value of ``col``; null forms one group of its own."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def major_group(col: Column | str, majors: Sequence[int]) -> Column:
    """The value as text for a major value, 'def' for every other value and for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*majors), c.cast("string")).otherwise(F.lit("def"))


def major_minor_counts(df: DataFrame, col: str, majors: Sequence[int] = (1, 2, 3, 5)) -> DataFrame:
    """grp, rows: one count per major value and one 'def' count for the other non-null values."""
    c = F.col(col)
    items = [(str(m), c == m) for m in majors] + [("def", c.isNotNull() & ~c.isin(*majors))]
    return labelled_counts(df, items, "grp", "rows")


def range_counts(df: DataFrame, ts: str, eras: Sequence[Era]) -> DataFrame:
    """range_start, rows: rows per era, empty eras at 0, rows outside all eras not counted."""
    items = [(e.start, e.contains(F.col(ts))) for e in eras]
    return labelled_counts(df, items, "range_start", "rows", label_type="timestamp_ntz")


def bucket_plan(
    df: DataFrame, ts: str, eras: Sequence[Era], target_rows: int = 2_500_000, overrides: dict | None = None
) -> DataFrame:
    """range_start, rows, modulus = max(1, ceil(rows / target_rows)) unless overridden per era start."""
    counts = range_counts(df, ts, eras)
    modulus = F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(target_rows))).cast("int")
    if overrides:
        for start, m in overrides.items():
            modulus = F.when(F.col("range_start") == ntz(start), F.lit(int(m))).otherwise(modulus)
    return counts.select("range_start", "rows", modulus.alias("modulus"))


def check_in_eras(df: DataFrame, ts: str, eras: Sequence[Era], what: str) -> None:
    """Raise LayoutError if some row has a null ``ts`` or one outside all eras (reads one column)."""
    inside = None
    for e in eras:
        inside = e.contains(F.col(ts)) if inside is None else inside | e.contains(F.col(ts))
    bad = df.select(ts).filter(F.col(ts).isNull() | ~inside)
    if not bad.isEmpty():
        raise LayoutError(f"{what}: some {ts} values are null or outside every era; nothing was written")


def _rebalanced(df: DataFrame, cols: Iterable[str], sort_col: str | None) -> DataFrame:
    out = df.hint("rebalance", *cols)
    if sort_col:
        out = out.sortWithinPartitions(*cols, sort_col)
    return out


# ---------------------------------------------------------------- range, then list


def write_range_list(
    df: DataFrame, ts: str, eras: Sequence[Era], col: str, majors: Sequence[int], path: str
) -> None:
    """Store ``df`` by era of ``ts``, then by major value of ``col`` ('def' for the rest and null).

    Fails before writing on a null or out-of-range ``ts``. Rows inside a leaf are sorted by
    ``ts`` so row-group statistics also skip data for narrower date ranges.
    """
    check_in_eras(df, ts, eras, "range-list layout")
    staged = df.withColumn("era", era_label(ts, eras)).withColumn("grp", major_group(col, majors))
    _rebalanced(staged, ["era", "grp"], ts).write.partitionBy("era", "grp").parquet(path)


def read_range_list(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The layout with its partition columns as strings (no type inference on 'era', 'grp')."""
    full = T.StructType(list(schema.fields) + [T.StructField("era", T.StringType()), T.StructField("grp", T.StringType())])
    return spark.read.schema(full).parquet(path)


def leaf_counts(layout: DataFrame, leaves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per leaf, every leaf of ``leaves`` present (0 when empty)."""
    counts = layout.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return leaves.join(counts, list(keys), "left").select(*keys, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def range_list_leaves(spark: SparkSession, eras: Sequence[Era], majors: Sequence[int]) -> DataFrame:
    grps = [str(m) for m in majors] + ["def"]
    return spark.createDataFrame([(e.label, g) for e in eras for g in grps], "era string, grp string")


def eras_overlapping(eras: Sequence[Era], lo: str, hi: str) -> list[Era]:
    """Eras that intersect [lo, hi); text timestamps compare in order."""
    return [e for e in eras if e.start < hi and lo < e.end]


def scan_range_list(
    layout: DataFrame, ts: str, eras: Sequence[Era], col: str, majors: Sequence[int],
    lo: str, hi: str, values: Sequence[int],
) -> DataFrame:
    """Rows with lo <= ts < hi and col in values, opening only the leaves that can hold them."""
    era_names = [e.label for e in eras_overlapping(eras, lo, hi)]
    grps = sorted({str(v) if v in majors else "def" for v in values})
    pruned = layout.filter(F.col("era").isin(*era_names) & F.col("grp").isin(*grps))
    return pruned.filter((F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi)) & F.col(col).isin(*values)).drop("era", "grp")


# ---------------------------------------------------------------- range, then hash


def hash_bucket(key: Column | str, modulus: Column) -> Column:
    """Bucket of a key: xxhash64 of the key as bigint, modulo the era's modulus (nulls share one bucket)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k.cast("bigint")), modulus.cast("bigint")).cast("int")


def era_modulus(ts: str, eras: Sequence[Era], moduli: dict[str, int]) -> Column:
    expr = None
    for e in eras:
        cond = e.contains(F.col(ts))
        val = F.lit(int(moduli[e.label]))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def write_range_hash(
    df: DataFrame, ts: str, eras: Sequence[Era], key: str, moduli: dict[str, int], path: str
) -> None:
    """Store ``df`` by era of ``ts``, then by hash bucket of ``key`` with a per-era modulus.

    The moduli are stored beside the data (``_moduli.json``; names starting with '_' are not
    read as data), so readers compute the same bucket for a key.
    """
    check_in_eras(df, ts, eras, "range-hash layout")
    staged = df.withColumn("era", era_label(ts, eras)).withColumn(
        "bucket", hash_bucket(key, era_modulus(ts, eras, moduli))
    )
    _rebalanced(staged, ["era", "bucket"], ts).write.partitionBy("era", "bucket").parquet(path)
    spark = df.sparkSession
    spark.createDataFrame([(e.label, int(moduli[e.label])) for e in eras], "era string, modulus int") \
        .coalesce(1).write.json(f"{path}/_moduli.json")


def read_moduli(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("era string, modulus int").json(f"{path}/_moduli.json")


def read_range_hash(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("era", T.StringType()), T.StructField("bucket", T.IntegerType())])
    return spark.read.schema(full).parquet(path)


def scan_range_hash(
    layout: DataFrame, moduli: dict[str, int], ts: str, eras: Sequence[Era], key: str,
    lo: str, hi: str, keys: Sequence[int],
) -> DataFrame:
    """Rows with lo <= ts < hi and key in keys, opening one bucket per era and key."""
    spark = layout.sparkSession
    overlapping = eras_overlapping(eras, lo, hi)
    # Bucket numbers are computed by the same Spark expression the writer used.
    probe = spark.createDataFrame(
        [(e.label, int(moduli[e.label]), int(k)) for e in overlapping for k in keys],
        "era string, modulus int, k bigint",
    ).select("era", hash_bucket("k", F.col("modulus")).alias("bucket"))
    leaves = [(r["era"], r["bucket"]) for r in probe.collect()]
    cond = F.lit(False)
    for era, bucket in leaves:
        cond = cond | ((F.col("era") == era) & (F.col("bucket") == bucket))
    pruned = layout.filter(cond)
    return pruned.filter(
        (F.col(ts) >= ntz(lo)) & (F.col(ts) < ntz(hi)) & F.col(key).isin(*keys)
    ).drop("era", "bucket")
