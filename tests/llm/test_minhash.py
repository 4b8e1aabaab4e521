"""Fingerprints estimate the share of common shingles."""

import random

from pyspark.sql import functions as F

from strata.llm.minhash import as_hex, fingerprint, likeness


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string")
    prints = rows.select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    return prints.select("a", "b", likeness(F.col("x"), F.col("y")).alias("like"), as_hex(F.col("x")).alias("x"), as_hex(F.col("y")).alias("y")).collect()


def test_likeness_is_close_to_the_true_share(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    pairs = []
    for n in (5, 6, 8, 15, 40, 100, 300, 3000):
        for share in (0, 0.3, 0.6, 0.8, 0.95, 0.99) * 6:
            start = words(int(n * share))
            pairs.append((" ".join(start + words(n - len(start))), " ".join(start + words(n - len(start)))))
    errors = []
    for r in compared(spark, pairs):
        a, b = shingles(r["a"]), shingles(r["b"])
        errors.append(r["like"] - len(a & b) / len(a | b))
    assert abs(sum(errors)) / len(errors) < 0.01 and sum(e * e for e in errors) / len(errors) < 0.04**2
    # Two of very few shingles can fall into one bin, which then knows only one of them.
    assert sorted(map(abs, errors))[-len(errors) // 50] < 0.12


def test_odd_texts(spark):
    same = [(None, ""), ("", " \n"), ("one two", " one\tTWO\n"), ("x " * 20000, "x " * 9)]
    for r in compared(spark, same):
        assert r["like"] == 1 and r["x"] == r["y"] and len(r["x"]) == 256
    assert all(r["like"] < 0.1 for r in compared(spark, [("", "one"), ("one", "two"), ("one two", "two one")]))
