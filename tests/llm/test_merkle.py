"""The distributed tree and its versions against a tree built level by level."""

import random

import pytest
from plain import sha
from pyspark.sql import functions as F

from strata.llm import merkle

SCHEMA = "doc_id bigint, lang string, leaf string, changed string, tree int"


def climb(nodes, at):
    """The root over a level, and the siblings on the way from one of its nodes."""
    path = []
    while len(nodes) > 1:
        start = at - at % 8
        path.append((nodes[start:at], nodes[at + 1 : start + 8]))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], path


def plain(rows):
    first = lambda x: (x is not None, x if x is not None else 0)
    name = lambda x: (x is not None, (x or "").encode())
    langs = sorted({r[1] for r in rows}, key=name)
    trees = {g: sorted((r for r in rows if r[1] == g), key=lambda r: (first(r[0]), r[2], r[3] or r[2])) for g in langs}
    subroots = [climb([r[2] for r in trees[g]], 0)[0] for g in langs]
    out = []
    for n, g in enumerate(langs):
        root, upper = climb(subroots, n)
        for at, (i, _, leaf, changed, _) in enumerate(trees[g]):
            path = climb([r[2] for r in trees[g]], at)[1] + upper
            node, copies = changed or leaf, []
            for before, after in path:
                node = sha("".join(before) + node + "".join(after))
                copies.append(node)
            proof = sha("".join("".join(b + a) for b, a in path))
            out.append((i, leaf, subroots[n], root, proof, copies if changed not in (None, leaf) else [], node, node == root))
    return sorted(out, key=repr)


def leaves(sizes):
    rng = random.Random(len(sizes))
    for lang, size in sizes.items():
        for i in range(size):
            leaf = sha(f"{lang}{i}")
            yield i * 3, lang, leaf, rng.choice([None, leaf, sha(f"changed {lang}{i}")]), 0


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 1}, {"en": 9, "ar": 8, "de": 70, None: 3}, {str(i): 2 for i in range(75)}, {}])
@pytest.mark.parametrize("height", [4, 1])
def test_versions(spark, sizes, height):
    """Whole trees in a block, and with blocks of one run, trees of many rounds."""
    rows = list(leaves(sizes))
    rows += [(None, "en", sha("no id"), None, 0)] * 2 if "en" in sizes else []
    got = merkle.leaf_versions(spark.createDataFrame(rows, SCHEMA), height=height).collect()
    assert sorted((tuple(r) for r in got), key=repr) == plain(rows)


def test_leaf_digest(spark):
    rows = spark.createDataFrame([("a", None, 12), ("", "é", None)], "a string, b string, c int")
    got = [r[0] for r in rows.select(merkle.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("1:a-2:12"), sha("0:2:é-")]
