"""Exact top-k search by integer inner product, term at a time over blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import written

QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
#: A term whose postings cover less than this share of a block is scattered by position.
SPARSE = 0.25


def usable(embedding: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(embedding.isNotNull() & ~bad, F.lit(False))


def _pack(ids: np.ndarray, vectors: list[np.ndarray]) -> tuple[bytes, bytes, int]:
    """Ids and a components-by-vectors matrix as bytes; shorter vectors lack the last terms."""
    width = max((len(v) for v in vectors), default=0)
    matrix = np.zeros((width, len(vectors)), np.int64)
    for i, v in enumerate(vectors):
        matrix[: len(v), i] = v
    return ids.astype(np.int64).tobytes(), matrix.tobytes(), len(vectors)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Packs (``block``, ``id``, ``weights``) rows, at most ``size`` of one block, into one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy(zero_copy_only=False)
            starts = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]))
            out: list[tuple] = []
            for a, b in zip(starts[:-1], starts[1:]):
                for i in range(a, b, size):
                    n = min(size, b - i)
                    part = batch.column(2).slice(i, n)
                    vectors = [v.values.to_numpy(zero_copy_only=False) for v in part]
                    out.append((int(block[i]), *_pack(batch.column(1).slice(i, n).to_numpy(zero_copy_only=False), vectors)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["block", "ids", "terms", "n"])

    ordered = rows.repartition("block").sortWithinPartitions("block")
    return ordered.mapInArrow(run, "block bigint, ids binary, terms binary, n bigint")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, best first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        at = np.concatenate((above, tied[np.argsort(ids[tied], kind="stable")[: k - len(above)]]))
    return at[np.lexsort((ids[at], -scores[at]))]


def _search(q_ids: np.ndarray, q_terms: np.ndarray, ids: np.ndarray, terms: np.ndarray, k: int) -> Iterator[tuple]:
    """Accumulates each query's scores over one block, one term after the other."""
    width = min(len(q_terms), len(terms))
    bound = float(np.abs(q_terms[:width]).max(initial=0)) * float(np.abs(terms[:width]).max(initial=0)) * max(width, 1)
    kind = np.int32 if bound < 2**31 else np.int64
    postings = []
    for t in range(width):
        docs = np.flatnonzero(terms[t])
        sparse = len(docs) < SPARSE * len(ids)
        postings.append((docs if sparse else slice(None), (terms[t][docs] if sparse else terms[t]).astype(kind)))
    weights = q_terms[:width].astype(kind)
    scores, part = np.empty(len(ids), kind), np.empty(len(ids), kind)
    for q, own in enumerate(q_ids):
        scores[:] = 0
        for t in np.flatnonzero(weights[:, q]):
            docs, posted = postings[t]
            scores[docs] += np.multiply(posted, weights[t, q], out=part[: len(posted)])
        keep = np.flatnonzero(ids != own) if (ids == own).any() else slice(None)
        found, found_ids = scores[keep], ids[keep]
        best = _best(found, found_ids, k)
        yield np.full(len(best), own), found_ids[best], found[best].astype(np.int64)


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k rows with the highest integer inner product for every query row, by exhaustive search.

    A component x counts as floor(scale * x). Queries are the rows of ``vectors`` for which
    ``is_query`` holds; every row is a candidate but those with the query's own id. Ties go to
    smaller ids. Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; fewer rows where
    there are fewer candidates.

    Vectors that are null or hold null, NaN or infinite components take no part, nor do rows
    without an id. A vector shorter than another lacks its last terms; an empty one scores zero.
    Rows repeated with one id are candidates each and one query, with the smallest vector. Scores are exact below 2**63.

    Queries and candidates are packed into blocks of fixed size. Each pair of blocks is one
    step: a term's non-zero weights are added into a dense score array per query, and the best k
    of the block go on to the merge.
    """
    weights = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    rows = written(
        vectors.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("bigint").alias("id"), weights.alias("weights"), F.coalesce(is_query, F.lit(False)).alias("asks")
        ),
        "vector-weights",
    )
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()

    def dealt(df: DataFrame, count: int, size: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "weights"), F.lit(-(-count // size) or 1))
        return df.select(block.alias("block"), "id", "weights")

    stored = written(_blocks(dealt(rows, total, CANDIDATE_BLOCK), CANDIDATE_BLOCK), "vector-blocks", total)
    queries = rows.filter("asks").groupBy("id").agg(F.min("weights").alias("weights"))
    asked = _blocks(dealt(queries, asking, QUERY_BLOCK), QUERY_BLOCK)
    blocks = F.sequence(F.lit(0).cast("bigint"), F.lit((-(-total // CANDIDATE_BLOCK) or 1) - 1).cast("bigint"))
    pairs = (
        asked.select(F.explode(blocks).alias("block"), F.col("ids").alias("q_ids"), F.col("terms").alias("q_terms"), F.col("n").alias("q_n"))
        .join(stored, "block")
        .select("q_ids", "q_terms", "q_n", "ids", "terms", "n")
        .repartition(F.xxhash64("q_ids", "ids"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(6))):
                q_ids, q_terms, q_n, ids, terms, n = (x.as_py() for x in row)
                found = _search(
                    np.frombuffer(q_ids, np.int64), np.frombuffer(q_terms, np.int64).reshape(-1, q_n),
                    np.frombuffer(ids, np.int64), np.frombuffer(terms, np.int64).reshape(-1, n), k,
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "id", "score"]
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.mapInArrow(run, "query_id bigint, id bigint, score bigint")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
