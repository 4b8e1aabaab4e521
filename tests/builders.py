"""Small forum tables built row by row for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources import FORUM_TABLES

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(), "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def schema_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, _TYPES[c.type]) for c in FORUM_TABLES[name].columns])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A forum table with the declared columns; columns a row leaves out are null."""
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> None:
    """Writes each table as ``root/<name>.parquet`` so that jobs reading a dump folder can run on it."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{root}/{name}.parquet")
