"""Removal of long strings that occur more than once in a corpus, by the smallest hash in a window.

A string of ``depth`` bytes that starts in two places has to be found among as many starts as
the corpus has bytes. So starts are put into buckets by a shorter string near them, and only buckets
that mix different strings are looked at again.

* A start's bucket is the smallest hash of a shorter string within a window behind it. Equal strings
  have the same smallest hash, and a run of starts with the same one is a single row, which keeps the
  table far smaller than the text.
* Runs that are equal as a whole occur twice, all their starts included. Runs that share a
  bucket but differ may still share some starts: their text goes on to the next round with a
  smaller window. In the last round each start has its own bucket.
* Tables of a round are removed once the next one has what it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.arrow import in_batches
from strata.session import Scratch, written

#: Windows of the rounds. The last is 1: a bucket for each string.
WINDOWS = (256, 16, 1)

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT, _HALF = np.uint64(29), np.uint64(32)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifiers of strings from those of two parts."""
    h = a * _M1 + b
    h ^= h >> _SHIFT
    h *= _M2
    h ^= h >> _HALF
    return h


def _refined(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """Joins each value with later ones, in doubling steps, until ``size`` neighbours are covered."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def _runs(data: bytes, window: int, depth: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one bucket: bucket, identifier of the whole run, first and last start, repeats.

    ``repeats`` marks a run that may hold the same string twice, as periodic texts do.
    """
    raw = np.frombuffer(data, np.uint8)
    short = _refined(raw.astype(np.uint64) + np.uint64(1), depth - window + 1, _pair)
    bucket = _refined(short, window, np.minimum)
    first = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1))
    last = np.append(first[1:], len(bucket)) - 1
    if window == 1:
        whole = np.array([xxhash.xxh3_64_intdigest(data[a : a + depth]) for a in first.tolist()], np.uint64)
        return bucket[first], whole, first, last, last > first
    size = depth - window + 1
    offsets = [*range(0, window - 1, size), window - 1]
    full = lambda at: reduce(_pair, (short[at + o] for o in offsets))
    whole = _pair(_pair(full(first), full(last)), (last - first).astype(np.uint64))
    edge = np.zeros(window - 1, np.uint64)
    chosen = np.flatnonzero(short == _refined(np.concatenate((edge, bucket, edge)), window, np.maximum))
    twice = (short[chosen[1:]] == short[chosen[:-1]]) & (np.diff(chosen) <= window)
    repeats = np.zeros(len(first), bool)
    if twice.any():
        repeats = np.isin(bucket[first], short[chosen[1:]][twice])
        for i in np.flatnonzero(repeats).tolist():
            whole[i] = xxhash.xxh3_64_intdigest(data[first[i] : last[i] + depth])
    return bucket[first], whole, first, last, repeats


def _scan(pieces: DataFrame, window: int, depth: int) -> DataFrame:
    """Runs of all pieces (``doc``, ``size``, ``piece``: its place in the document, ``data``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, sizes, places = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            found = []
            for i, data in enumerate(batch.column(3)):
                if len(text := data.as_py()) >= depth:
                    bucket, whole, first, last, repeats = _runs(text, window, depth)
                    same = [np.full(len(first), c[i]) for c in (docs, sizes, places)]
                    found.append((bucket.view(np.int64), whole.view(np.int64), *same, first + places[i], last + places[i], repeats))
            if found:
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "whole", "doc", "size", "piece", "first", "last", "repeats"])

    return pieces.select("doc", "size", "piece", "data").mapInArrow(
        run, "bucket bigint, whole bigint, doc bigint, size bigint, piece bigint, first bigint, last bigint, repeats boolean"
    )


def _cut(pieces: DataFrame, open_runs: DataFrame, depth: int) -> DataFrame:
    """The text of runs that the next round looks at, each once."""
    wanted = open_runs.groupBy("doc", "size", "piece").agg(F.collect_set(F.struct("first", "last")).alias("runs"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        seen = set()  # copies of a document need no second look
        for batch in batches:
            for doc, size, piece, data, runs in zip(*batch.columns):
                key = (doc.as_py(), size.as_py(), piece.as_py())
                if key in seen:
                    continue
                seen.add(key)
                text = data.as_py()
                for r in runs.as_py():
                    yield *key[:2], r["first"], text[r["first"] - key[2] : r["last"] - key[2] + depth]

    schema = pa.schema({"doc": pa.int64(), "size": pa.int64(), "piece": pa.int64(), "data": pa.binary()})
    joined = pieces.join(wanted, ["doc", "size", "piece"]).select("doc", "size", "piece", "data", "runs")
    return joined.mapInArrow(lambda b: in_batches(texts(b), schema), "doc bigint, size bigint, piece bigint, data binary")


def repeated_starts(pieces: DataFrame, depth: int, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Runs of places (``doc``, ``size``, ``first``, ``last``) where a string of ``depth`` bytes starts that also starts elsewhere."""
    found, scratch = [], Scratch(pieces.sparkSession, "substring-rounds")
    keep = lambda starts: found.append(written(starts.select("doc", "size", "first", "last"), "repeated-starts", count))
    for window in windows:
        runs = scratch.write(_scan(pieces, window, depth))
        count = runs.count()
        shared = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("repeats").alias("repeats")).filter("n > 1 or repeats")
        buckets = scratch.write(shared.select("bucket"), count)
        live = scratch.write(runs.join(buckets, "bucket"), count)
        scratch.remove(runs, buckets)
        classes = scratch.write(
            live.groupBy("bucket", "whole").agg(
                F.count(F.lit(1)).alias("n"), F.max("repeats").alias("repeats"), F.min(F.struct("doc", "size", "piece", "first", "last")).alias("one")
            ),
            count,
        )
        keep(live.join(classes.filter("n > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi"))
        if window == 1:
            keep(live.filter("repeats"))
        else:
            mixed = classes.groupBy("bucket").agg((F.count(F.lit(1)) > 1).alias("mixed"))
            still = classes.join(mixed, "bucket").filter("mixed or (n = 1 and repeats)").select("one.*")
            done, pieces = pieces, scratch.write(_cut(pieces, still, depth), count)
            scratch.remove(done)
        scratch.remove(live, classes)
    scratch.remove(pieces)
    return reduce(DataFrame.unionByName, found)


def remove_repeats(docs: DataFrame, depth: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes covered by a ``depth``-byte string that also starts elsewhere.

    Returns ``id``, ``n_bytes``, ``removed`` (spans of removed bytes, end exclusive, as long as
    possible) and ``kept``: the remaining bytes, joined. Strings are judged on the texts as given,
    in the same document or another one, and may overlap; none crosses documents. A null text is
    empty; repeated rows count as copies of each other and stay; an empty table gives an empty
    result. Identifiers have 128 bits, so a wrong match is not to be expected at any size.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(data).alias("doc"), F.octet_length(data).cast("bigint").alias("size"), data.alias("data")
    )
    starts = repeated_starts(texts.withColumn("piece", F.lit(0).cast("bigint")), depth)
    spans = written(
        starts.groupBy(F.col("doc").alias("d"), F.col("size").alias("s")).agg(F.collect_set(F.struct("first", "last")).alias("runs")),
        "substring-spans",
        texts.count(),
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, data, runs in zip(*batch.columns):
                text, removed = data.as_py(), []
                for a, b in sorted((r["first"], r["last"] + depth) for r in runs.as_py() or []):
                    if removed and a <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], b)
                    else:
                        removed.append({"start": a, "end": b})
                cuts = [0, *(x for r in removed for x in (r["start"], r["end"])), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                yield key.as_py(), len(text), removed, kept

    joined = texts.join(spans, (F.col("doc") == F.col("d")) & (F.col("size") == F.col("s")), "left").select("id", "data", "runs")
    kind = joined.schema["id"].dataType
    schema = pa.schema({
        "id": to_arrow_type(kind), "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "kept": pa.binary(),
    })
    return joined.mapInArrow(
        lambda b: in_batches(rows(b), schema),
        f"id {kind.simpleString()}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )


def repeats_report(docs: DataFrame) -> DataFrame:
    """Removed bytes, removed spans and a digest of what is left, per document."""
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda a, r: a + r["end"] - r["start"])
    return remove_repeats(docs).select(
        F.col("id").alias("doc_id"), "n_bytes", length.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
