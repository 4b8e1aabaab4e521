"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its word shingles.
Documents link when their fingerprints differ in few bits, and links chain into components.

Close fingerprints are found without comparing all pairs. Each fingerprint is cut into two
32-bit segments. If two fingerprints differ in at most four bits, they differ in at most two
bits of one segment, so the Hamming balls of radius one around that segment share a value.
Every distinct fingerprint enters the table under all values of both balls; rows that meet
under a value are compared in full. Within a value only a spanning forest of the links is kept
(never all pairs), which loses no component however large the group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components
from strata.session import written

HASH_SEED = 42
#: The two-segment index finds every pair up to this distance.
MAX_DISTANCE = 4
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit integer; zero for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, and every shingle counts as
    often as it occurs. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _BLOCK):
        spans = zip(starts[i : min(i + _BLOCK, n)].tolist(), last[i : i + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (``id``, ``print``: the fingerprint as a signed long) per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(run, f"id {slim.schema['id'].dataType.simpleString()}, print bigint")


def _forest(group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (from, to) from one member of each component of a group of distinct fingerprints to the others."""
    rest = group
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        todo = [start]
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                yield np.full(len(found), start), found
                todo.extend(found)


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows that are sorted by key, within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    two = starts[sizes == 2]
    a, b = prints[two], prints[two + 1]
    near = np.bitwise_count(a ^ b) <= distance
    out = [(a[near], b[near])]
    for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        out.extend(_forest(prints[s : s + n], distance))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``src``, ``dst``) that join the same components as all pairs within the distance.

    ``prints`` holds distinct fingerprints in its column ``print``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the two-segment index covers distances from 0 to {MAX_DISTANCE}")
    ball = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i).cast("bigint") for i in range(32)))
    low, high = F.col("print").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("print", 32)
    tables = F.concat(
        F.transform(ball, lambda m: low.bitwiseXOR(m)),
        F.transform(ball, lambda m: high.bitwiseXOR(m).bitwiseOR(F.lit(1 << 32))),
    )

    def linked(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, found = (np.concatenate(column) for column in zip(*parts))
        ends = _links(keys, found.view(np.uint64), max_distance)
        return pa.RecordBatch.from_arrays([pa.array(e.view(np.int64)) for e in ends], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # rows of the last key so far
        for batch in batches:
            keys, found = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held and held[-1][0][0] != keys[0]):
                yield linked([*held, (keys[:cut], found[:cut])])
                held = []
            held.append((keys[cut:], found[cut:]))
        if held:
            yield linked(held)

    entries = prints.select(F.explode(tables).alias("key"), "print")
    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(run, "src bigint, dst bigint").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and component of every document.

    Returns ``id``, ``print`` (signed long) and ``component``: the smallest id among all
    documents that a chain of links reaches, the document itself included. Texts that are null,
    empty or white space have fingerprint zero and link like any other. Repeated rows stay
    repeated; rows without an id get their component's smallest id, null if it has none. An
    empty table gives an empty result; columns beyond the two named are ignored.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    count = prints.count()
    classes = written(prints.groupBy("print").agg(F.min("id").alias("first")), "fingerprint-classes", count)
    roots = connected_components(close_links(classes.select("print"), max_distance), rows=count)
    rooted = classes.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(smallest, "root").select("print", "component"), "print").select("id", "print", "component")
