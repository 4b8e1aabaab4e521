"""From raw documents to a token stream: quality, near duplicates, personal data, mixing, tokens."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, jobs, mixing, pii, quality, simhash
from strata.session import written


def _with_row(docs: DataFrame) -> DataFrame:
    """Adds ``__row``, which tells rows apart unless they agree in id, language and text."""
    return docs.withColumn("__row", F.struct("doc_id", F.xxhash64("lang", "text").alias("hash")))


def _without(docs: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Drops the rows whose ``__row`` is among the ids of ``rows``."""
    gone = written(rows.select(F.col("id").alias("__row")).distinct(), name)
    return docs.join(gone, "__row", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    facts = docs.withColumn("__facts", F.struct(*(c for c in docs.columns if c != "text")))
    good = quality.assess(facts, id_col="__facts", with_text=True).filter("kept")
    return good.select("id.*", "text").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the smallest id.

    A missing id is smallest. Rows that agree in id, language and text stay once.
    """
    rows = _with_row(docs)
    copies = simhash.near_duplicates(rows, id_col="__row").filter("id != component")
    repeated = written(rows.groupBy("__row").count().filter("count > 1").select("__row"), "repeated-rows")
    left = _without(rows, copies, "copies")
    once = left.join(repeated, "__row", "left_anti")
    return once.unionByName(left.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources at weights 1, 2, 3, repeating; a document comes up to three times."""
    return mixing.mix(docs, F.regexp_count("text", F.lit(jobs.WORD)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts as token ids."""
    codec = bpe.Codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    return codec.encode(docs).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
