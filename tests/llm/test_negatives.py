"""Hard negatives and packed products against plain inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score int"


@pytest.mark.parametrize("largest", [0, 1, 2**7, 2**20, 2**28])
def test_packed_products(largest):
    rng = np.random.default_rng(largest)
    for count, width in ((1, 1), (7, 3), (50, 64), (0, 5)):
        a, c = (rng.integers(-largest, largest + 1, (n, width)) for n in (5, count))
        assert (negatives.packed_products(a, c) == a @ c.T).all()
        assert (negatives.packed_products(np.abs(a), -np.abs(c)) == np.abs(a) @ -np.abs(c).T).all()


def plain(rows, anchors):
    usable = [
        (i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor in sorted({r[0] for r in usable if anchors(r[0])}):
        _, own, vector = min((r for r in usable if r[0] == anchor), key=lambda r: r[1:])
        scored = sorted((-dot(vector, v), i, label) for i, label, v in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            hard = [s for s in scored if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(anchor, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 20, 40])
def test_hard_negatives(spark, monkeypatch, cells):
    """Odd rows: nulls, infinite and missing components, equal vectors, repeated ids, a label on most rows."""
    monkeypatch.setattr(negatives, "CANDIDATE_CELLS", cells)
    monkeypatch.setattr(negatives, "ANCHOR_CELLS", cells)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.3, 1) for _ in range(6)], rng.choice([1, 1, 1, 2, 3]), 0) for i in range(120)]
    rows += [(200 + i, [1.0, 0.5, 0.25], 1 + i % 2, 0) for i in range(30)]
    rows += [(10, [0.5] * 6, 2, 0), (10, [0.5] * 6, 1, 0), (None, [1.0], 1, 0), (300, None, 1, 0), (310, [1.0], None, 0)]
    rows += [(320, [float("inf")], 1, 0), (330, [1.0, None], 1, 0), (340, [], 3, 0), (350, [float("nan")], 2, 0), (360, [1.0] * 6, 9, 0)]
    found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = sorted(tuple(r) for r in found.collect())
    assert got == plain(rows, lambda i: i % 10 == 0) and len(got) > 100


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
