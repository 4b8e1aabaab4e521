"""Byte-level BPE encoding and decoding of whole documents.

Frequent words are encoded once, on the driver, and compiled into a transducer that every
worker memory-maps. Other words are merged exactly by the tokenizer's own ranks. Which words are
in the transducer therefore affects speed only, never the ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from strata.llm.lexicon import Lexicon, compile_lexicon

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces beyond this length are merged with a queue, in n log n steps.
LONG_PIECE = 400
#: Words kept in a worker's memory before it starts afresh.
MEMO_WORDS = 200_000
#: Bytes of text, or token ids, that a worker converts at a time.
PART_SIZE = 1_000_000
_LETTERS = re.compile(r" [^\W\d_]+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Token bytes, merge ranks and added tokens of a tokenizer file."""

    def __init__(self, text: str):
        data, letters = json.loads(text), _byte_letters()
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        ids = {bytes(letters[c] for c in k): v for k, v in data["model"]["vocab"].items() if k not in self.added}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        merged = [bytes(letters[c] for c in a + b) for a, b in pairs]
        single = sorted((k for k in ids if len(k) == 1), key=ids.__getitem__)
        self.ranks = {token: rank for rank, token in enumerate([*single, *merged])}
        self.ids = ids
        self.same = all(ids[t] == r for t, r in self.ranks.items())
        self.tokens = {v: k for k, v in ids.items()} | {v: k.encode() for k, v in self.added.items()}
        self._merger = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        self._by_rank = sorted(self.ranks, key=self.ranks.__getitem__)

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text, by merging its lowest-ranked pairs first."""
        found = self._merge_long(piece) if len(piece) > LONG_PIECE else self._merger.encode_ordinary(piece.decode())
        return found if self.same else [self.ids[self._by_rank[r]] for r in found]

    def _merge_long(self, piece: bytes) -> list[int]:
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] + parts[after[i]]
                if pair in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], i, len(pair)))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, size = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(i)
            offer(before[i])
        return [self.ranks[p] for p in parts if p is not None]


def frequent_words(docs: DataFrame, limit: int, text_col: str = "text") -> list[str]:
    """The ``limit`` most frequent words of the whole corpus, each with its leading space.

    Tasks count the words of each batch of texts and pass on those met at least three times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count: Counter = Counter()
            for text in batch.column(0):
                count.update(_LETTERS.findall(text.as_py() or ""))
            found = [(w, n) for w, n in count.items() if n > 2 and len(w) < 64]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "n"])

    counts = docs.select(text_col).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


class Tokenizer:
    """A tokenizer file and a compiled lexicon, as the workers see them."""

    def __init__(self, vocabulary: str, lexicon: str):
        with open(vocabulary, encoding="utf-8") as file:
            self.vocabulary = Vocabulary(file.read())
        self.lexicon = Lexicon(lexicon)
        added = sorted(self.vocabulary.added, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added))) if added else None
        self._split = regex.compile(SPLIT)
        self._memo: dict[str, bytes] = {}

    def _pieces(self, text: str) -> list[str]:
        if self._added is None or not self._added.search(text):
            return self._split.findall(text)
        out, at = [], 0
        for found in self._added.finditer(text):
            out += [*self._split.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return out + self._split.findall(text[at:])

    def _learn(self, words: set[str]) -> None:
        """Puts the ids of new words into the memo: from the lexicon, else by merging."""
        order = list(words)
        for word, ids in zip(order, self.lexicon.find(map(str.encode, order))):
            if ids is None:
                special = self.vocabulary.added.get(word)
                ids = array("i", self.vocabulary.merge(word.encode()) if special is None else [special]).tobytes()
            self._memo[word] = ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        pieces = [self._pieces(t) for t in texts]
        words = set().union(*pieces)
        if len(self._memo) > MEMO_WORDS:
            self._memo.clear()
        self._learn(words.difference(self._memo))
        return [b"".join(map(self._memo.__getitem__, p)) for p in pieces]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _parts(batch: pa.RecordBatch, at: int) -> Iterator[pa.RecordBatch]:
    """A batch in parts, each with about a million bytes or ids in column ``at``."""
    column = batch.column(at)
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    sizes = length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // PART_SIZE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str, lexicon: str) -> Tokenizer:
    return Tokenizer(SparkFiles.get(vocabulary), SparkFiles.get(lexicon))


class Codec:
    """Encodes and decodes columns of a session with one tokenizer file.

    The tokenizer file and the compiled lexicon travel to the executors as Spark files; an
    executor that joins late fetches them too.
    """

    def __init__(self, docs: DataFrame, tokenizer_file: str, lexicon_words: int = 50_000, text_col: str = "text"):
        with open(tokenizer_file, encoding="utf-8") as file:
            text = file.read()
        vocabulary = Vocabulary(text)
        folder, run = tempfile.mkdtemp(prefix="strata-bpe-"), uuid.uuid4().hex[:12]
        self._names = (f"vocabulary-{run}.json", f"lexicon-{run}.npy")
        with open(os.path.join(folder, self._names[0]), "w", encoding="utf-8") as file:
            file.write(text)
        words = [w.encode() for w in frequent_words(docs, lexicon_words, text_col)]
        compile_lexicon({w: vocabulary.merge(w) for w in words}, os.path.join(folder, self._names[1]))
        for name in self._names:
            docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))

    def _map(self, df: DataFrame, source: str, target: str, kind: DataType, convert: Callable) -> DataFrame:
        names = self._names
        keep = [c for c in df.columns if c != target]
        at = keep.index(source)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = _tokenizer(*names)
            for part in (p for batch in batches for p in _parts(batch, at)):
                column = convert(tokenizer, part.column(at))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*keep, target])

        slim = df.select(*keep)
        return slim.mapInArrow(run, StructType([*slim.schema, StructField(target, kind)]))

    def encode(self, df: DataFrame, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
        """Adds the token ids of ``text_col``; a null text has none. A column named ``ids_col`` is replaced.

        Whole texts are encoded, of any length, and repeated rows stay. Added tokens of the
        tokenizer file are found in the text; none are put around it.
        """

        def convert(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
            ids = tokenizer.encode([text.as_py() or "" for text in texts])
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        return self._map(df, text_col, ids_col, ArrayType(IntegerType()), convert)

    def decode(self, df: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
        """Adds the text of ``ids_col``, added tokens included; null ids give an empty text."""

        def convert(tokenizer: Tokenizer, ids: pa.Array) -> pa.Array:
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_pylist()
            spans = zip(ends, ends[1:], ids.is_valid().to_pylist())
            return pa.array([tokenizer.decode(values[a:b].tolist()) if given else "" for a, b, given in spans], pa.string())

        return self._map(df, ids_col, text_col, StringType(), convert)
