"""Structured Streaming jobs: deduplicated appends, layout ingestion, running counts.

Every job reads a file stream (a folder, or a glob for a single file), keeps its progress in
a checkpoint folder, and is run with ``trigger(availableNow=True)``: it processes what has
arrived and stops, and a later run resumes from the checkpoint.

Sinks written through ``foreachBatch`` are made safe to replay: a micro-batch that ran but
was not committed before a failure runs again after restart, so appends first drop the keys
already stored (an anti join against the table itself), and published aggregates overwrite
their target. Rows that are set aside have no key to compare; a stream of their own writes them to
Spark's file sink, which commits files and progress together. So nothing is stored twice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import Era, era_label
from strata.operators import layouts, scoring


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def _run(stream: DataFrame, sink, checkpoint: str, mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(mode).foreachBatch(sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def _set_aside(bad: DataFrame, reason: str, quarantine: str, checkpoint: str) -> None:
    bad.withColumn("reason", F.lit(reason)).writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}_set_aside") \
        .trigger(availableNow=True).start(quarantine).awaitTermination()


def _exists(spark: SparkSession, path: str) -> bool:
    return scoring.path_exists(spark, path)


def dedup_stream(
    spark: SparkSession, source: str, schema: T.StructType, table: str, quarantine: str, checkpoint: str,
    key: str = "id", max_files: int | None = None,
) -> DataFrame:
    """Keeps ``table`` with each non-null ``key`` once, whichever micro-batch brings it first.

    Rows with a null key go to ``quarantine``. Returns the stored table.
    """
    def upsert(batch: DataFrame, epoch: int) -> None:
        fresh = batch.filter(F.col(key).isNotNull()).dropDuplicates([key])
        if _exists(spark, table):
            fresh = fresh.join(spark.read.schema(schema).parquet(table).select(key), key, "left_anti")
        fresh.write.mode("append").parquet(table)

    stream = file_stream(spark, source, schema, max_files)
    _set_aside(stream.filter(F.col(key).isNull()), f"null {key}", quarantine, checkpoint)
    _run(stream, upsert, checkpoint)
    return spark.read.schema(schema).parquet(table)


def ingest_range_list_stream(
    spark: SparkSession, source: str, schema: T.StructType, ts: str, eras: Sequence[Era], col: str,
    majors: Sequence[int], layout: str, quarantine: str, checkpoint: str, key: str = "id",
    max_files: int | None = None,
) -> DataFrame:
    """Appends each micro-batch into the era-by-group layout at ``layout``, each key once.

    Rows with a null or out-of-range ``ts`` go to ``quarantine``. A key maps to one leaf
    (rows with one key are identical), so the replay check reads only the leaves the batch
    touches. Returns the layout.
    """
    def ingest(batch: DataFrame, epoch: int) -> None:
        staged = batch.withColumn("era", era_label(ts, eras)).withColumn("grp", layouts.major_group(col, majors))
        good = staged.filter(F.col("era").isNotNull()).dropDuplicates([key])
        if _exists(spark, layout):
            leaves = [(r["era"], r["grp"]) for r in good.select("era", "grp").distinct().collect()]
            touched = F.lit(False)
            for era, grp in leaves:
                touched = touched | ((F.col("era") == era) & (F.col("grp") == grp))
            stored = layouts.read_range_list(spark, layout, schema).filter(touched).select("era", "grp", key)
            good = good.join(stored, ["era", "grp", key], "left_anti")
        good.write.mode("append").partitionBy("era", "grp").parquet(layout)

    stream = file_stream(spark, source, schema, max_files)
    _set_aside(stream.filter(era_label(ts, eras).isNull()), f"{ts} null or outside every era", quarantine, checkpoint)
    _run(stream, ingest, checkpoint)
    return layouts.read_range_list(spark, layout, schema)


def group_counts_stream(
    spark: SparkSession, source: str, schema: T.StructType, col: str, majors: Sequence[int],
    out: str, checkpoint: str, max_files: int | None = None,
) -> DataFrame:
    """Running row counts per major value of ``col`` ('def' for other non-null values).

    A streaming aggregation in complete mode; its state lives in the checkpoint, so a restart
    counts no row twice, and each micro-batch overwrites ``out`` with the full counts.
    """
    stream = file_stream(spark, source, schema, max_files).filter(F.col(col).isNotNull())
    counts = stream.groupBy(layouts.major_group(col, majors).alias("grp")).agg(F.count(F.lit(1)).alias("rows"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts, publish, checkpoint, mode="complete")
    labels = spark.createDataFrame([(str(m),) for m in majors] + [("def",)], "grp string")
    stored = spark.read.schema("grp string, rows bigint").parquet(out) if _exists(spark, out) else \
        spark.createDataFrame([], "grp string, rows bigint")
    return labels.join(stored, "grp", "left").select("grp", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
