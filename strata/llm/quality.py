"""Quality rules for documents: text statistics and n-gram perplexity bands per language.

The language model predicts letters: bytes fall into 64 classes (letters without case, digits,
spaces, marks, symbols one by one, and the bytes of characters beyond ASCII), each predicted from
the four before it. A text's surprise counts per letter or digit: symbols strewn between the words
then add to it, while a mean over all bytes would be lowered by those that are easy to predict.
Spark counts the runs of all documents and smooths them in groups that share their last two
context classes, which hold at most 2**18 runs each. The finished model is a pair of sorted arrays
per language. It grows with the corpus, so tasks map it into memory as a file and hold only the
pages they touch.
"""

from __future__ import annotations

import fcntl
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyarrow.parquet import ParquetFile
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from strata.session import new_run_dir, written

ORDER = 5
_BITS = 6
#: Runs that a task counts together before it passes them on.
_HELD = 1 << 21
_SYMBOLS = b"#*$%&|<>"


def _classes() -> np.ndarray:
    """Class of each byte: a-z 1 to 26, digits 27, white space 28, marks 29 to 31, symbols 32 to 39, others above."""
    table = np.full(256, 31, np.int32)
    for b in range(256):
        if chr(b).isascii() and chr(b).isalpha():
            table[b] = ord(chr(b).lower()) - 96
        elif 48 <= b <= 57:
            table[b] = 27
        elif b in b" \t\n\v\f\r":
            table[b] = 28
        elif b in b".,;:!?'\"()-":
            table[b] = 29
        elif b in _SYMBOLS:
            table[b] = 32 + _SYMBOLS.index(b)
        elif 33 <= b < 127:
            table[b] = 30
        elif b > 127:
            table[b] = 40 + b % 24
    return table


_CLASS = _classes()
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(np.arange(256), list(_SYMBOLS))


def grams(text: str | None) -> np.ndarray:
    """The text's runs of five byte classes as numbers, its start marked by four spaces.

    A run's context comes first, nearest class foremost, and the predicted class last. In sorted
    order, runs with the same end of their context therefore lie together.
    """
    row = np.concatenate((np.full(ORDER - 1, 28, np.int32), _CLASS[np.frombuffer((text or "").encode(), np.uint8)]))
    n, out = len(row) - ORDER + 1, np.zeros(len(row) - ORDER + 1, np.int32)
    for at in (*range(ORDER - 2, -1, -1), ORDER - 1):
        out = out << _BITS | row[at : at + n]
    return out


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows."""
    data = (text or "").encode()
    raw = np.frombuffer(data, np.uint8)
    words = data.split()
    chars = int(np.count_nonzero(~_SPACE[raw] & (raw & 0xC0 != 0x80)))
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        ids = dict(zip(words, range(len(words))))
        w = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
        pairs = np.unique(w[:-1] * len(words) + w[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(words) + w[2:], return_inverse=True, return_counts=True)
        again = count[window] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i : len(words) - 2 + i] |= again
        repeated = int(np.count_nonzero(covered))
    return len(words), chars, int(np.count_nonzero(_SYMBOL[raw])), len(lines) - len(set(lines)), repeated


def _shorter(runs: np.ndarray) -> np.ndarray:
    """Runs without the farthest class of their context."""
    return runs >> 2 * _BITS << _BITS | runs & (1 << _BITS) - 1


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """Modified Kneser-Ney discounts of runs seen 0, 1, 2 and more times, from how many were seen 1 to 4 times."""
    n = [max(1, x) for x in (ones, twos, threes, fours)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def _seen(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _tables(runs: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and counts per order, longest first. Shorter ones count the different runs that they end."""
    tables = [(runs, counts)]
    for _ in range(ORDER - least):
        tables.append(np.unique(_shorter(tables[-1][0]), return_counts=True))
    return tables


def _pair_chances(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chance of a class after another one, for all pairs of a language."""
    chance = np.full(1 << _BITS, 1 / (1 << _BITS))
    singles = np.bincount(pairs & (1 << _BITS) - 1, minlength=1 << _BITS)
    table = np.zeros((1 << _BITS, 1 << _BITS), np.int64)
    table.flat[pairs] = counts
    for level in (singles[None], table):
        discounts = _discounts(*_seen(level[level > 0]))
        off, total = discounts[np.minimum(level, 3)], np.maximum(level.sum(axis=1, keepdims=True), 1)
        chance = (level - off + off.sum(axis=1, keepdims=True) * chance) / total
    return chance.ravel()


def _chances(runs: np.ndarray, counts: np.ndarray, discounts: dict[int, np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Chance of each run's last class given its context, judged without one occurrence of the run.

    Without that, a text of rare letters would look likely because the model has read it.
    """
    levels, names, own = [], runs, np.ones(len(runs), np.int64)
    for size, (known, n) in zip(range(ORDER, 2, -1), _tables(runs, counts, 3)):
        off = discounts[size]
        context = np.unique(known >> _BITS, return_inverse=True)[1]
        total, held = np.bincount(context, n), np.bincount(context, off[np.minimum(n, 3)])
        at = np.searchsorted(known, names)
        before, left = n[at], n[at] - own
        rest = held[context[at]] - off[np.minimum(before, 3)] + off[np.minimum(left, 3)]
        levels.append((left - off[np.minimum(left, 3)], rest, total[context[at]] - own))
        names, own = _shorter(names), own * (before == 1)
    chance = pairs[names]
    for kept, rest, total in reversed(levels):
        chance = np.where(total > 0, (kept + rest * chance) / np.maximum(total, 1), chance)
    return chance


def count_grams(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """How often each run of byte classes occurs per language, over all texts (``lang``, ``gram``, ``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
        fresh: dict[str | None, list[np.ndarray]] = {}

        def merge() -> None:
            for lang, parts in fresh.items():
                runs, n = np.unique(np.concatenate(parts), return_counts=True)
                if lang in held:
                    both = np.concatenate((held[lang][0], runs))
                    runs, at = np.unique(both, return_inverse=True)
                    n = np.bincount(at, np.concatenate((held[lang][1], n))).astype(np.int64)
                held[lang] = runs, n
            fresh.clear()

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, (runs, n) in held.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(n)], ["lang", "gram", "n"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                fresh.setdefault(lang.as_py(), []).append(grams(text.as_py()))
                size += len(fresh[lang.as_py()][-1])
                if size > _HELD:
                    merge()
                    size = 0
                    if sum(len(runs) for runs, _ in held.values()) > _HELD:
                        yield from counted()
        merge()
        yield from counted()

    slim = docs.select(F.col(lang_col).cast("string"), text_col)
    return slim.mapInArrow(run, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=2)
def _mapped(folder: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs and logarithms of their chances, mapped from a file that the executor's first task makes of ``folder``."""
    path = os.path.join(SparkFiles.getRootDirectory(), os.path.basename(folder))
    with open(f"{path}.lock", "w") as lock:
        fcntl.flock(lock, fcntl.LOCK_EX)
        if not os.path.exists(path):
            table = np.memmap(f"{path}.part", "<i4", "w+", shape=(2, size))
            store, inside = FileSystem.from_uri(folder)
            for file in store.get_file_info(FileSelector(inside)):
                if file.path.endswith(".parquet"):
                    with store.open_input_file(file.path) as data:
                        for group in ParquetFile(data).iter_batches(batch_size=1):
                            start = group.column("start")[0].as_py()
                            for row, name in zip(table, ("runs", "logs")):
                                part = np.frombuffer(group.column(name)[0].as_buffer(), "<i4")
                                row[start : start + len(part)] = part
            table.flush()
            os.replace(f"{path}.part", path)
    runs, logs = np.memmap(path, "<i4", "r", shape=(2, size))
    return runs, logs.view("<f4")


class LanguageModels:
    """Modified Kneser-Ney models of the languages of ``docs``, stored below the shared folder.

    Every executor reads them from there, so that folder must be one that Arrow can open: mounted, or
    in HDFS or an object store. The session's own process only sees how many runs each group has.
    """

    def __init__(self, docs: DataFrame, lang_col: str = "lang", text_col: str = "text"):
        context = F.shiftright("gram", 3 * _BITS)
        groups = written(
            count_grams(docs, lang_col, text_col).groupBy("lang", context.alias("context"))
            .agg(F.array_sort(F.collect_list(F.struct("gram", "n"))).alias("runs")),
            "language-runs",
        )

        def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for lang, context, runs in zip(*batch.columns):
                    yield lang.as_py(), context.as_py(), *(c.to_numpy() for c in runs.values.flatten())

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, _, runs, counts in unpacked(batches):
                *tables, (pairs, _) = _tables(runs, counts, 2)
                facts = [(lang, size, i, n) for size, (_, c) in zip((5, 4, 3), tables) for i, n in enumerate(_seen(c))]
                facts += [(lang, 2, int(pair), 1) for pair in pairs]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*facts), (pa.string(), *[pa.int64()] * 3))], ["lang", "size", "key", "n"])

        facts: dict[str | None, dict[int, dict[int, int]]] = {}
        sums = groups.mapInArrow(tally, "lang string, size bigint, key bigint, n bigint").groupBy("lang", "size", "key").agg(F.sum("n").alias("n"))
        for lang, size, key, n in sums.collect():
            facts.setdefault(lang, {}).setdefault(size, {})[key] = n
        discounts = {lang: {size: _discounts(*(f[size][i] for i in range(4))) for size in (3, 4, 5)} for lang, f in facts.items()}
        pairs = {lang: _pair_chances(*(np.array(list(x), np.int64) for x in (f[2], f[2].values()))) for lang, f in facts.items()}

        def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, context, runs, counts in unpacked(batches):
                logs = np.log(_chances(runs, counts, discounts[lang], pairs[lang])).astype(np.float32)
                columns = [pa.array([x], t) for x, t in ((lang, pa.string()), (context, pa.int32()), (runs.tobytes(), pa.binary()), (logs.tobytes(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "context", "runs", "logs"])

        sizes = sorted(groups.select("lang", "context", F.size("runs")).collect(), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
        ends = np.cumsum([0, *(r[2] for r in sizes)]).tolist()
        starts = {(r[0], r[1]): start for r, start in zip(sizes, ends)}
        self._spans: dict[str | None, tuple[int, int]] = {}
        for r, start, end in zip(sizes, ends, ends[1:]):
            self._spans[r[0]] = self._spans.get(r[0], (start, end))[0], end

        def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, context, runs, counts in unpacked(batches):
                logs = np.log(_chances(runs, counts, discounts[lang], pairs[lang])).astype("<f4")
                columns = [pa.array([starts[lang, context]]), *(pa.array([x.tobytes()]) for x in (runs.astype("<i4"), logs))]
                yield pa.RecordBatch.from_arrays(columns, ["start", "runs", "logs"])

        self._model = new_run_dir(docs.sparkSession, "language-model"), ends[-1]
        groups.mapInArrow(smooth, "start bigint, runs binary, logs binary").write.parquet(self._model[0])

    def surprise(self, lang: str | None, text: str | None) -> float:
        """Negative log-likelihood of a text that the models have counted, per letter or digit; zero if it is empty."""
        found = grams(text)
        if not len(found):
            return 0.0
        runs, logs = (x[slice(*self._spans[lang])] for x in _mapped(*self._model))
        different, n = np.unique(found, return_counts=True)
        last = different & (1 << _BITS) - 1
        letters = int(n[(last < 28) | (last >= 40)].sum())
        return -float(logs[np.searchsorted(runs, different)].astype(float) @ n) / max(1, letters)


def assess(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    spread: float = 5.0,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    text_col: str = "text",
    with_text: bool = False,
) -> DataFrame:
    """Text statistics, perplexity and verdict per document.

    Returns ``id``, ``lang``, the five counts of :func:`statistics`, ``surprise`` (negative
    log-likelihood per letter or digit, the logarithm of the perplexity), ``base_failed`` and ``kept``. A
    document fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of them in repeated windows. Others are kept if their surprise
    lies in their language's band: from the first quartile to the third, widened on each side by
    ``spread`` times their distance. Each different score counts once in the quartiles, so copies
    don't narrow the band.

    A null text has no words and fails; documents without a language share a model and a band.
    Whole texts count, repeated rows stay, an empty table gives an empty result.

    ``with_text`` adds each document's ``text``. The verdicts then need no join with the documents,
    which would shuffle all texts.
    """
    models = LanguageModels(docs, lang_col, text_col)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, surprise = [], []
            for lang, text in zip(batch.column(1), batch.column(2)):
                rows.append(statistics(text.as_py()))
                surprise.append(models.surprise(lang.as_py(), text.as_py()))
            numbers = np.array(rows, np.int64).reshape(-1, len(names))
            columns = [*batch.columns[: len(given)], *map(pa.array, numbers.T.copy()), pa.array(surprise, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*given, *names, "surprise"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    given = slim.columns if with_text else ["id", "lang"]
    fields = [*(StructField(n, slim.schema[n].dataType) for n in given), *(StructField(n, LongType()) for n in names)]
    scores = written(
        slim.mapInArrow(run, StructType([*fields, StructField("surprise", DoubleType())]))
        .withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        ),
        "quality-scores",
    )
    quartile = lambda p: F.percentile_approx("surprise", p, 10_000)
    bands = (
        scores.filter(~F.col("base_failed")).select("lang", "surprise").distinct().groupBy("lang")
        .agg(quartile(0.25).alias("low"), quartile(0.75).alias("high"))
        .withColumn("room", spread * (F.col("high") - F.col("low")))
        .select(F.col("lang").alias("band"), (F.col("low") - F.col("room")).alias("low"), (F.col("high") + F.col("room")).alias("high"))
    )
    inside = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return scores.join(F.broadcast(bands), F.col("lang").eqNullSafe(F.col("band")), "left").select(
        *scores.columns, (~F.col("base_failed") & inside).alias("kept")
    )
