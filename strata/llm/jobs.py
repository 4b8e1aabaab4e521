"""Ready-made jobs over the tables of a folder, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, licenses, mixing, pii, quality, simhash, substrings, vectors, warc

TOKENIZER = "byte_bpe_50k.json"
#: Runs without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2, 3, repeating."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    found = mixing.mixed_shares(docs, F.regexp_count("text", F.lit(WORD)))
    return found.select(
        F.col("id").alias("doc_id"), "size", F.col("words").alias("source_size"), "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners, by integer inner product, of every vector whose id is divisible by 20."""
    found = vectors.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids and the text decoded from them, as digests."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    codec = bpe.Codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    decoded = codec.decode(codec.encode(docs).select("doc_id", "token_ids"))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    return substrings.repeats_report(_table(spark, root, "documents"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.license_report(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from the web archives that it was written to."""
    return warc.archive_round_trip(_table(spark, root, "pages"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in each document."""
    return pii.personal_data_report(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics, surprise under the corpus's language models, and verdict per document."""
    found = quality.assess(_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), *(c for c in found.columns if c not in ("id", "lang")))
