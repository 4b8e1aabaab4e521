"""Column expressions used across the forum jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A timestamp_ntz literal; independent of the session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def with_one_row(df: DataFrame, one: DataFrame) -> DataFrame:
    """``df`` with the columns of the one-row frame ``one`` added.

    ``one`` is evaluated once, as a scalar subquery, and its values are inlined into every row;
    no join or exchange is planned for it. ``one`` must hold exactly one row.
    """
    value = one.select(F.struct(*one.columns).alias("_one")).scalar()
    return df.withColumn("_one", value).select(*df.columns, "_one.*")


def family_key(parent: str = "parentid", post_id: str = "id") -> Column:
    """Key shared by a question and its answers: the parent when it is above 0, else the post itself."""
    return F.when(F.col(parent) > 0, F.col(parent)).otherwise(F.col(post_id))


def noon_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp rounded to the nearest day (a time from noon on counts as the next day)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col + F.expr("INTERVAL 12 HOURS"))


@dataclass(frozen=True)
class Era:
    """A half-open time range [start, end) with the label it is stored or reported under."""

    label: str
    start: str
    end: str

    def contains(self, ts: Column) -> Column:
        return (ts >= ntz(self.start)) & (ts < ntz(self.end))


def five_year_eras(first_year: int = 2005, count: int = 4, width: int = 5, sep: str = "to") -> list[Era]:
    """Consecutive eras of ``width`` years, labelled '<start><sep><end>', e.g. '2005to2010'."""
    eras = []
    for i in range(count):
        lo = first_year + i * width
        hi = lo + width
        eras.append(Era(f"{lo}{sep}{hi}", f"{lo}-01-01 00:00:00", f"{hi}-01-01 00:00:00"))
    return eras


def era_label(ts: Column | str, eras: Sequence[Era], other: str | None = None) -> Column:
    """Label of the era holding ``ts``; ``other`` (or null) outside all eras, null for a null ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    expr = None
    for era in eras:
        cond = era.contains(col)
        expr = F.when(cond, F.lit(era.label)) if expr is None else expr.when(cond, F.lit(era.label))
    fallback = F.lit(other) if other is not None else F.lit(None).cast("string")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(fallback))


def labelled_counts(
    df: DataFrame,
    items: Iterable[tuple[object, Column]],
    label_name: str,
    count_name: str,
    label_type: str = "string",
) -> DataFrame:
    """One row per (label, predicate) with the number of rows matching it, zeros included.

    All predicates are counted in a single aggregation (partial counts per task, one tiny
    final merge), then the one-row result is unpivoted.
    """
    items = list(items)
    aggs = [F.count_if(pred).alias(f"_c{i}") for i, (_, pred) in enumerate(items)]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(label).cast(label_type).alias(label_name), F.col(f"_c{i}").alias(count_name))
            for i, (label, _) in enumerate(items)
        ]
    )
    return one.select(F.inline(rows))


def rows_equal_key(df: DataFrame) -> Column:
    """A value equal for two rows exactly when every column is equal or both are null."""
    return F.struct(*[F.col(c) for c in df.columns])
