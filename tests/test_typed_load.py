"""The typed load moves only rows with a repeated id, and counts the same however those are found."""

import pytest

from builders import table
from strata.operators import integrity
from strata.session import new_run_dir
from strata.sources import FORUM_TABLES


@pytest.fixture
def badges(spark):
    """Made-up badges: one good, one twice, two that differ in one id, a long name twice, and two without an id."""
    long = {"id": 5, "name": "x" * 51}
    rows = [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}, {"id": 2, "name": "b"}, {"id": 3, "name": "c"}, {"id": 3}]
    return table(spark, "badges", [*rows, long, long, {"name": "d"}, {"name": "d"}])


def test_rows_with_an_id_of_their_own_are_not_shuffled(badges, capsys):
    alone, copies = integrity.split_repeated(badges, "id")
    alone.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(r["name"] for r in alone.collect()) == ["a", "d", "d"]
    assert sorted((r["id"], r["_copies"]) for r in copies.collect()) == [(2, 2), (3, 1), (3, 1), (5, 2)]


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_counts_and_reasons(spark, badges, monkeypatch, few):
    monkeypatch.setattr(integrity, "BROADCAST_KEYS", few)
    out = new_run_dir(spark, "load")
    loaded = integrity.typed_load(spark, badges, FORUM_TABLES["badges"], out)
    assert [tuple(r) for r in loaded.collect()] == [("badges", 9, 2, 6, 1)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine/badges").collect())
    assert reasons == ["name longer than 50"] * 2 + ["null id"] * 2 + ["rows with this id differ"] * 2
