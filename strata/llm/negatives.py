"""Hard negatives for contrastive training, scored exactly with several candidates to a multiplication.

All components are integers. The components of some candidates are made non-negative by adding a
bias and laid side by side into the bits of one wide integer, each in a field that holds any sum of
products. Multiplying that integer by an anchor's component multiplies every field at once; the
fields of the summed products, less the share of the biases, are the inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.vectors import usable
from strata.session import written

#: Vector components that a task holds of the candidates, and of the anchors.
CANDIDATE_CELLS, ANCHOR_CELLS = 1 << 20, 1 << 18
_ANCHORS_AT_ONCE = 64


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products (anchors x candidates) of the rows of two ``int64`` matrices.

    Exact wherever the product fits in 64 bits: a single field may overflow, and the wrap-around
    cancels out when the biases are taken off.
    """
    count, width = candidates.shape
    low_a, low_c = int(anchors.min(initial=0)), int(candidates.min(initial=0))
    largest = width * (int(anchors.max(initial=0)) - low_a) * (int(candidates.max(initial=0)) - low_c)
    bits = max(largest.bit_length(), 1)
    fields = max(64 // bits, 1)
    each = -(-count // fields)
    unsigned = lambda x: np.uint64(x % 2**64)
    a, c = anchors.view(np.uint64), candidates.view(np.uint64)

    words = np.zeros((each, width), np.uint64)
    for f in range(fields):
        part = c[f * each : (f + 1) * each] - unsigned(low_c)
        words[: len(part)] |= part << np.uint64(f * bits)
    sums = np.einsum("at,wt->aw", a - unsigned(low_a), words)
    mask = unsigned(2**bits - 1 if fields > 1 else -1)
    lifted = np.concatenate([sums >> np.uint64(f * bits) & mask for f in range(fields)], axis=1)[:, :count]
    bias = unsigned(low_c) * a.sum(1)[:, None] + unsigned(low_a) * c.sum(1)[None] - unsigned(width * low_a * low_c)
    return (lifted + bias).view(np.int64)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, best first."""
    at = np.arange(len(scores))
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.lexsort((ids[at], ~scores[at]))[:k]]


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The vectors of a table as a matrix; shorter vectors end in zeros."""
    lists = rows["weights"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


#: From an anchor's row, the labels and ids of a block and the anchor's scores there to its finds.
Choice = Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]]


def _scan(anchors: DataFrame, rows: DataFrame, width: int, choose: Choice, schema: str) -> DataFrame:
    """Scores all ``rows`` for all ``anchors``, block by block, and returns what ``choose`` keeps of each block."""
    total, asking = rows.count(), anchors.count()
    blocks = max(1, -(-total * width // CANDIDATE_CELLS))
    groups = max(1, -(-asking * width // ANCHOR_CELLS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Rows are dealt by position, so that equal vectors don't meet in one block.
    dealt = lambda df, n: (F.monotonically_increasing_id() % n).cast("int")
    left = anchors.select("*", dealt(anchors, groups).alias("group")).select("*", every(blocks).alias("block"))
    right = rows.select("*", dealt(rows, blocks).alias("block")).select("*", every(groups).alias("group"))
    names = [c.split()[0] for c in schema.split(", ")]

    def run(asked: pa.Table, block: pa.Table) -> pa.Table:
        weights, candidates = _matrix(asked, width), _matrix(block, width)
        labels, ids = block["label"].to_numpy(), block["id"].to_numpy()
        facts = asked.drop_columns(["weights", "group", "block"]).to_pylist()
        found: list[tuple] = []
        for start in range(0, len(facts) if len(ids) else 0, _ANCHORS_AT_ONCE):
            part = slice(start, start + _ANCHORS_AT_ONCE)
            for anchor, scores in zip(facts[part], packed_products(weights[part], candidates)):
                found.extend(choose(anchor, labels, ids, scores))
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(names)})

    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of other labels that score almost as high.

    A component x counts as floor(scale * x), and a row's score is its inner product with the
    anchor. The positives of an anchor are the ``positives`` best other rows of its label. A
    positive's negatives are the ``negatives`` best rows of other labels with a score between the
    two percentages of the positive's. Ties go to smaller ids. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``;
    fewer rows where there are fewer, none for a positive without any.

    Rows with a null id or label, and vectors that are null or hold null, NaN or infinite
    components, take no part. A vector shorter than another lacks its last components; an empty
    one scores zero. Rows repeated with one id are candidates each and one anchor, with the
    smallest label and vector; an anchor's own id is never its candidate. Scores are exact below 2**63.

    Every anchor meets every row in a pair of blocks of bounded size, once for the positives and,
    with their scores known, once for the negatives.
    """
    weights = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    usable_row = usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
    rows = written(
        vectors.filter(usable_row).select(
            F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), weights.alias("weights"),
            F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        ),
        "labelled-weights",
    )
    width = max(1, rows.agg(F.max(F.size("weights"))).first()[0] or 0)
    candidates = rows.drop("asks")
    one = F.min(F.struct("label", "weights")).alias("one")
    anchors = written(
        rows.filter("asks").groupBy("id").agg(one).select(F.col("id").alias("anchor_id"), "one.label", "one.weights"), "anchors"
    )

    def same_label(anchor: dict, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        at = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["anchor_id"]))
        for i in at[_first(scores[at], ids[at], positives)]:
            yield anchor["anchor_id"], ids[i], scores[i]

    def other_labels(anchor: dict, labels: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> Iterator[tuple]:
        others = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["anchor_id"]))
        there = scores[others]
        for p in anchor["found"]:
            least, most = -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100
            at = others[(there >= least) & (there <= most)]
            for i in at[_first(scores[at], ids[at], negatives)]:
                yield anchor["anchor_id"], p["place"], p["id"], p["score"], ids[i], scores[i]

    near = _scan(anchors, candidates, width, same_label, "anchor_id bigint, id bigint, score bigint")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    found = (
        near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
        .groupBy("anchor_id").agg(F.collect_list(F.struct("place", "id", "score")).alias("found"))
    )
    asked = written(anchors.join(found, "anchor_id"), "anchors-with-positives")
    hard = _scan(
        asked, candidates, width, other_labels,
        "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    ranked = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
