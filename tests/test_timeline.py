"""The timeline of reopened families against a plain walk over each family's groups."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from builders import write_tables
from helpers import data_dir
from strata.jobs import milestones


def _walk(root: str, single: bool) -> Counter:
    table = lambda name: pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    posts = {p["id"]: p for p in table("posts")}
    families = defaultdict(list)
    for h in table("posthistory"):
        if (post := posts.get(h["postid"])) is not None:
            families[post["parentid"] if (post["parentid"] or 0) > 0 else post["id"]].append((h, post))
    shown = Counter()
    for family, rows in families.items():
        types = {h["posthistorytypeid"] for h, _ in rows}
        if 11 not in types or not types & {1, 2, 3}:
            continue
        days = None
        for time in sorted({h["creationdate"] for h, _ in rows}, key=lambda t: (t is None, t or 0)):
            group = [(h, p) for h, p in rows if h["creationdate"] == time]
            day = time and (time + dt.timedelta(hours=12)).date()
            row = lambda h, p: (family, h["postid"], time, h["posthistorytypeid"], p["posttypeid"])
            if days is None:
                shown.update(row(h, p) for h, p in group if p["posttypeid"] == 1 and h["posthistorytypeid"] in (1, 2, 3))
                days = {day}
                continue
            resets = [(h, p) for h, p in group if p["posttypeid"] == 1 and h["posthistorytypeid"] in (1, 2, 3, 10, 11)]
            age = lambda since: (day - since).days if day and since else 0
            due = age(min(days)) >= 90
            shown.update({row(h, p) for h, p in (group if due else resets)})
            recent = {d for d in days if age(d) < 90} if len(resets) < len(group) else set()
            if resets or due:
                days = {day} if single else {day} | recent
    names = {t["id"] for t in table("posthistorytypes")}, {t["id"] for t in table("posttypes")}
    return Counter({r: n for r, n in shown.items() if r[3] in names[0] and r[4] in names[1]})


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("single", [False, True], ids=["dates", "one date"])
def test_timeline_matches_plain_walk(spark, scale, single):
    job = milestones.reopened_timeline_single_state if single else milestones.reopened_timeline
    got = job(spark, data_dir(scale)).select("parentid", "postid", "creationdate", "posthistorytypeid", "posttypeid")
    assert Counter(map(tuple, got.collect())) == _walk(data_dir(scale), single)


def _dense_families(spark, root: str) -> None:
    """Invented families with many changes per day, shared instants, missing times and long gaps."""
    rng = random.Random(8)
    posts, history = [], []
    for family in range(1, 61):
        members = [(family, 1, 0), (1000 + family, 2, family)]
        posts += [{"id": i, "posttypeid": kind, "parentid": parent, "creationdate": dt.datetime(2020, 1, 1)} for i, kind, parent in members]
        time = dt.datetime(2020, 1, 1)
        for _ in range(rng.choice([3, 40, 120])):
            time += dt.timedelta(hours=rng.choice([0, 0, 1, 5, 12, 24 * 20, 24 * 45, 24 * 90 - 1, 24 * 90]))
            history.append({"postid": rng.choice(members)[0], "posthistorytypeid": rng.choice([2, 4, 5, 5, 5, 10, 11]),
                            "creationdate": rng.choice([time] * 30 + [None])})
    write_tables(spark, root, {
        "posts": posts, "posthistory": [{"id": n, **h} for n, h in enumerate(history)],
        "posttypes": [{"id": i, "type": f"p{i}"} for i in (1, 2)],
        "posthistorytypes": [{"id": i, "type": f"h{i}"} for i in (2, 4, 5, 10, 11)],
    })


def test_timeline_of_dense_families(spark, tmp_path):
    root = str(tmp_path)
    _dense_families(spark, root)
    for single, job in ((False, milestones.reopened_timeline), (True, milestones.reopened_timeline_single_state)):
        got = job(spark, root).select("parentid", "postid", "creationdate", "posthistorytypeid", "posttypeid")
        # Unlike copies, different rows equal in these columns show once after the first group.
        assert set(map(tuple, got.collect())) == set(_walk(root, single)) and got.count() > 500
