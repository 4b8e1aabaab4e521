"""Cascading erasure along declared foreign keys, and date-range retention built on it.

A *step* removes the rows of one table whose key column names a row reached by the step
before it. Steps are found by walking the key graph from a root table outward; each hop is
a semi join on the key, never a nested loop. A row matched by several steps is labelled
with the first one, so every row is counted once. Labelling one table takes one left join
per step on that table against the distinct key values of the step (adaptive execution
broadcasts those key sets when their measured size is small and shuffles otherwise; a hot
key on the large side is split by the skew-join rule).

A key may have several columns, which must all be equal; a null in any of them matches nothing.
A table can also be restricted to its owner: of the rows that are reached, only those that
belong to an erased member go.

Nothing here changes its input: survivors are written to a new folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import with_one_row
from strata.operators.integrity import fk_orphans
from strata.session import run_concurrently
from strata.sources.forum import ForeignKey, key_columns, key_name


@dataclass(frozen=True)
class Step:
    """Remove rows of ``table`` whose ``columns`` are, by position, one of the distinct ``keys``.

    With ``owner``, a column and its allowed values, only rows that hold one of them there.
    """

    step: int
    level: int
    depth: int
    table: str
    columns: tuple[str, ...]
    path: str
    keys: DataFrame
    owner: tuple[str, DataFrame] | None = None

    @property
    def column(self) -> str:
        return key_name(self.columns)


def _distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).dropna().distinct()


def _same(df: DataFrame, columns: Sequence[str], keys: DataFrame) -> Column:
    return reduce(Column.__and__, (df[c] == keys[k] for c, k in zip(columns, keys.columns)))


def _naming(df: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose ``columns`` are one of ``keys``."""
    named = keys.toDF(*(f"_key{i}" for i in range(len(columns))))
    return df.join(named, _same(df, columns, named), "left_semi")


def erase_steps(
    tables: Mapping[str, DataFrame],
    fks: Sequence[ForeignKey],
    root: str,
    ids: DataFrame,
    root_key: str = "id",
    owners: Mapping[str, str] | None = None,
) -> list[Step]:
    """Steps that erase the ``root`` rows with ``root_key`` in ``ids`` (one column) and all rows
    reaching them through ``fks``, deepest level first, then by table and column.

    ``owners`` maps a table to the column that names its rows' owner: rows of that table go only
    if it is one of ``ids``, and only such rows are followed further.

    Levels follow the erasure report: the root rows are level 1 and a row ``d`` hops away is
    level ``d + 2``. A cyclic key graph is rejected.
    """
    owners = owners or {}
    raw: list[tuple[int, str, tuple[str, ...], str, DataFrame]] = [(0, root, (root_key,), f"{root}.{root_key}", ids)]
    queue = [(root, ids, f"{root}.{root_key}", 0, frozenset([root]), (root_key,))]
    while queue:
        parent, keys, path, depth, ancestors, keyed_by = queue.pop(0)
        # Rows of ``parent`` reached so far are those whose ``keyed_by`` is in ``keys``.
        reached = _naming(tables[parent], keyed_by, keys)
        if parent in owners:
            reached = _naming(reached, (owners[parent],), ids)
        for fk in sorted((f for f in fks if f.parent == parent), key=lambda f: (f.child, key_columns(f.column))):
            if fk.child in ancestors:
                raise ValueError(f"cyclic foreign keys through {fk.label}; erasure needs an acyclic key graph")
            whole = key_columns(fk.parent_column) == keyed_by and parent not in owners
            parent_keys = keys if whole else _distinct_keys(reached, key_columns(fk.parent_column))
            child_path, columns = f"{fk.label}>{path}", key_columns(fk.column)
            raw.append((depth + 1, fk.child, columns, child_path, parent_keys))
            queue.append((fk.child, parent_keys, child_path, depth + 1, ancestors | {fk.child}, columns))

    def level(depth: int) -> int:
        return 1 if depth == 0 else depth + 2

    ordered = sorted(raw, key=lambda r: (-level(r[0]), r[1], r[2]))
    return [
        Step(i + 1, level(d), d, t, c, p, k, (owners[t], ids) if t in owners else None)
        for i, (d, t, c, p, k) in enumerate(ordered)
    ]


def label_table(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """``df`` with ``_step``, the first step that removes the row, or null if it survives.

    ``_named`` is the first step that reaches the row; a row that is reached but belongs to another
    owner survives and has no ``_step``.
    """
    def marked(out: DataFrame, columns: Sequence[str], keys: DataFrame, flag: str, value: int) -> DataFrame:
        names = [f"_k{i}" for i in range(len(columns))]
        marks = keys.toDF(*names).withColumn(flag, F.lit(value))
        return out.join(marks, _same(out, columns, marks.select(*names)), "left").drop(*names)

    ordered = sorted(steps, key=lambda s: s.step)
    out = df
    for s in ordered:
        out = marked(out, s.columns, s.keys, f"_f{s.step}", s.step)
    flags = [f"_f{s.step}" for s in ordered]
    named = F.coalesce(*flags) if flags else F.lit(None)
    out = out.withColumn("_named", named.cast("int")).drop(*flags)
    owner = next((s.owner for s in ordered if s.owner), None)
    if owner is None:
        return out.withColumn("_step", F.col("_named"))
    own = marked(out, (owner[0],), owner[1], "_own", 1)
    return own.withColumn("_step", F.when(F.col("_own").isNotNull(), F.col("_named"))).drop("_own")


def labelled_tables(tables: Mapping[str, DataFrame], steps: Sequence[Step]) -> dict[str, DataFrame]:
    names = sorted({s.table for s in steps})
    return {t: label_table(tables[t], [s for s in steps if s.table == t]) for t in names}


def _step_frame(spark: SparkSession, steps: Sequence[Step]) -> DataFrame:
    return spark.createDataFrame(
        [(s.step, s.level, s.depth, s.table, s.column, s.path) for s in steps],
        "step int, level int, depth int, table_name string, column_name string, path string",
    )


def dry_run(tables: Mapping[str, DataFrame], steps: Sequence[Step]) -> DataFrame:
    """step, level, table_name, column_name, rows: rows each step would remove (zeros kept)."""
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for t, lab in labelled_tables(tables, steps).items():
        c = lab.filter(F.col("_step").isNotNull()).groupBy(F.col("_step").alias("step")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        counts = c if counts is None else counts.unionByName(c)
    return _step_frame(spark, steps).join(counts, "step", "left").select(
        "step", "level", "table_name", "column_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def removed_rows(tables: Mapping[str, DataFrame], steps: Sequence[Step], id_col: str = "id") -> DataFrame:
    """table_name, id, step, path, depth: one row per removed row (exact copies give one row)."""
    spark = next(iter(tables.values())).sparkSession
    parts = None
    for t, lab in labelled_tables(tables, steps).items():
        p = lab.filter(F.col("_step").isNotNull()).select(
            F.lit(t).alias("table_name"), F.col(id_col).cast("bigint").alias("id"), F.col("_step").alias("step")
        )
        parts = p if parts is None else parts.unionByName(p)
    meta = _step_frame(spark, steps).select("step", "path", "depth")
    return parts.distinct().join(F.broadcast(meta), "step").select("table_name", "id", "step", "path", "depth")


def survivors(tables: Mapping[str, DataFrame], steps: Sequence[Step]) -> dict[str, DataFrame]:
    """The rows of every table that no step removes (tables without steps pass unchanged)."""
    lab = labelled_tables(tables, steps)
    out = {}
    for t, df in tables.items():
        out[t] = lab[t].filter(F.col("_step").isNull()).drop("_step", "_named") if t in lab else df
    return out


def orphan_check(tables: Mapping[str, DataFrame], steps: Sequence[Step], fks: Sequence[ForeignKey]) -> DataFrame:
    """Orphan rows per declared key before and after the erasure, and those that it made.

    Returns child_table, child_column, parent_table, orphans_before, orphans_after (among the
    survivors) and new_orphans (surviving rows that name an erased row).
    """
    kept, name = survivors(tables, steps), ["child_table", "child_column", "parent_table"]
    before = fk_orphans(tables, fks).select(*name, F.col("orphan_rows").alias("orphans_before"))
    after = fk_orphans(kept, fks).select(*name, F.col("orphan_rows").alias("orphans_after"))
    labelled = labelled_tables(tables, steps)
    counts = []
    for fk in fks:
        gone = labelled[fk.parent].filter("_step is not null").select(F.col(fk.parent_column).alias(fk.column))
        left = kept[fk.child].select(fk.column).join(gone, fk.column, "left_semi").agg(F.count(F.lit(1)).alias("new_orphans"))
        counts.append(left.select(*(F.lit(x).alias(n) for x, n in zip((fk.child, fk.column, fk.parent), name)), "new_orphans"))
    return before.join(after, name).join(reduce(DataFrame.unionByName, counts), name)


def write_survivors(
    spark: SparkSession, tables: Mapping[str, DataFrame], steps: Sequence[Step], out: str
) -> DataFrame:
    """Writes each table's survivors to ``out/<table>``; table_name, rows_before, rows_removed, rows_after.

    Counts come from the input and from the written tables read back, so the report
    describes what was stored.
    """
    kept = survivors(tables, steps)
    run_concurrently([(lambda t=t, df=df: df.write.parquet(f"{out}/{t}")) for t, df in kept.items()])
    report = None
    for t in kept:
        before = tables[t].agg(F.count(F.lit(1)).alias("rows_before"))
        after = spark.read.parquet(f"{out}/{t}").agg(F.count(F.lit(1)).alias("rows_after"))
        row = with_one_row(before, after).select(
            F.lit(t).alias("table_name"),
            "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            "rows_after",
        )
        report = row if report is None else report.unionByName(row)
    return report


def orphaned_rows(kept: Mapping[str, DataFrame], steps: Sequence[Step]) -> DataFrame:
    """table_name, rows_orphaned: rows of the survivors that still name an erased row."""
    counts = [
        df.agg(F.count("_named").alias("rows_orphaned")).select(F.lit(t).alias("table_name"), "rows_orphaned")
        for t, df in labelled_tables(kept, steps).items()
    ]
    return reduce(DataFrame.unionByName, counts)


def explicit_steps(seed: DataFrame, order: Sequence[tuple[str, str]]) -> list[Step]:
    """Steps in a given order, all keyed by one seed key set (one column)."""
    return [Step(i + 1, 1, 1, t, (c,), f"{t}.{c}", seed) for i, (t, c) in enumerate(order)]
