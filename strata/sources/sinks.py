"""Writers. Every job writes to a folder of its own and reads the result back from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def snapshot_copy(df: DataFrame, path: str) -> DataFrame:
    """A full, unpartitioned copy of a table in the new folder ``path``, read back from there."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
