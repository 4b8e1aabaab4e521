"""Scoring: a published worked example, the floor, reruns, and a plain-Python model of the windows."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from builders import ts
from helpers import data_dir
from strata.jobs import scoring as scoring_jobs
from strata.operators import scoring
from strata.session import new_run_dir

EVENT_SCHEMA = "user_id bigint, creationdate timestamp_ntz, postid bigint, action string, score int"

# The non-idle events of a published worked example for one member (id 8014824), window
# 2022-01-01 to 2022-06-06, seeded by a stored row of 2021-12-31 with total 745 and streak -29.
EXAMPLE_EVENTS = [
    ("2022-01-25 20:39:27.530", 70855373, "asked", 3), ("2022-01-25 21:05:09.870", 70709385, "commented", 2),
    ("2022-01-25 21:09:28.080", 70764701, "commented", 2), ("2022-01-25 21:14:02.083", 66700604, "commented", 2),
    ("2022-01-25 21:14:41.870", 70772906, "commented", 2), ("2022-01-25 21:19:42.260", 57894281, "commented", 2),
    ("2022-01-25 21:22:02.827", 70777859, "commented", 2), ("2022-01-25 21:25:06.313", 70806391, "commented", 2),
    ("2022-01-25 21:26:11.807", 70816587, "commented", 2), ("2022-01-25 21:44:38.397", 70836226, "commented", 2),
    ("2022-02-07 22:10:32.213", 69320242, "commented", 2), ("2022-02-09 00:00:00.000", 60652908, "voted", 1),
    ("2022-02-17 16:59:21.797", 37229338, "commented", 2), ("2022-02-17 17:11:59.353", 37229338, "commented", 2),
    ("2022-02-23 20:21:25.870", 71243583, "not accepted answer", 5), ("2022-02-28 00:00:00.000", 61316005, "voted", 1),
    ("2022-05-04 14:52:41.273", 72115079, "asked", 3), ("2022-05-17 20:19:08.417", 72280192, "asked", 3),
    ("2022-05-17 20:19:08.417", 72280193, "not accepted answer", 5), ("2022-05-18 00:00:00.000", 72115079, "voted", 1),
    ("2022-05-18 07:58:09.127", 72285262, "not accepted answer", 5), ("2022-05-18 13:05:42.420", 72115079, "commented", 2),
    ("2022-05-18 14:47:40.190", 72115079, "commented", 2),
]
# (rwn, tot, tot_idle_score) at points of the published output.
EXAMPLE_CHECKS = [(1, 740, 0), (25, 743, 0), (34, 761, 0), (69, 774, 0), (99, 769, 0), (129, 764, 0),
                  (147, 770, 0), (148, 775, 0), (170, 785, -18)]


def _score(spark, events, history=None, ts1="2022-01-01 00:00:00"):
    prior = scoring.prior_state(history, ts1)
    return scoring.running_score(events, scoring.idle_stretches(events, prior), prior)


def test_published_worked_example(spark):
    member = 8014824
    rows = [(member, ts(t), p, a, s) for t, p, a, s in EXAMPLE_EVENTS]
    # A second member, active on the first and the last day, spans the calendar.
    rows += [(1, ts("2022-01-01 08:00:00"), 5, "voted", 1), (1, ts("2022-06-05 08:00:00"), 6, "voted", 1)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    seed = spark.createDataFrame(
        [(member, ts("2021-12-31 00:00:00"), None, "idle", 0, 745, -1, -29, 0)], scoring.HISTORY_SCHEMA
    )
    out = {r["rwn"]: r for r in _score(spark, events, seed).filter(F.col("user_id") == member).collect()}
    assert len(out) == 170
    assert sum(1 for r in out.values() if r["action"] == "idle") == 147
    for rwn, tot, idle in EXAMPLE_CHECKS:
        assert (out[rwn]["tot"], out[rwn]["tot_idle_score"]) == (tot, idle), rwn


def test_total_is_floored_at_zero(spark):
    start = dt.datetime(2020, 1, 1, 9)
    rows = [(1, start, 1, "asked", 3), (1, start + dt.timedelta(days=61), 2, "commented", 2)]
    out = {r["rwn"]: r for r in _score(spark, spark.createDataFrame(rows, EVENT_SCHEMA), ts1="2020-01-01").collect()}
    assert out[1]["tot"] == 3
    assert out[31]["tot"] == 0 and out[31]["tot_idle_score"] == 0
    assert out[61]["tot"] == 0
    assert out[62]["action"] == "commented" and out[62]["tot"] == 2


def test_rerun_of_a_window_appends_nothing(spark):
    root = data_dir("sf0.001")
    path = new_run_dir(spark, "rerun")
    first = scoring_jobs.score_windows(spark, root, [scoring_jobs.MONTHLY_WINDOWS[0]], path).count()
    posts, votes, comments = scoring_jobs._sources(spark, root)
    scoring.score_window(spark, posts, votes, comments, *scoring_jobs.MONTHLY_WINDOWS[0], path)
    assert scoring.read_history(spark, path).count() == first > 0


def _events_model(con, ts1, ts2, horizon):
    q = f"""
    WITH acc AS (SELECT DISTINCT acceptedanswerid AS aid FROM posts WHERE creationdate >= TIMESTAMP '{horizon}'
                 AND acceptedanswerid > 0)
    SELECT owneruserid, creationdate, id, 'asked', 3 FROM posts WHERE creationdate >= '{ts1}' AND creationdate < '{ts2}'
      AND owneruserid > 0 AND id > 0 AND parentid = 0
    UNION ALL SELECT owneruserid, creationdate, id,
      CASE WHEN id IN (SELECT aid FROM acc) THEN 'accepted answer' ELSE 'not accepted answer' END,
      CASE WHEN id IN (SELECT aid FROM acc) THEN 10 ELSE 5 END
      FROM posts WHERE creationdate >= '{ts1}' AND creationdate < '{ts2}' AND owneruserid > 0 AND id > 0 AND parentid > 0
    UNION ALL SELECT userid, creationdate, postid, 'voted', 1 FROM votes
      WHERE creationdate >= '{ts1}' AND creationdate < '{ts2}' AND userid > 0 AND postid > 0
    UNION ALL SELECT userid, creationdate, postid, 'commented', 2 FROM comments
      WHERE creationdate >= '{ts1}' AND creationdate < '{ts2}' AND userid > 0 AND postid > 0
    """
    return con.execute(q).fetchall()


def model_windows(root: str, windows) -> list[tuple]:
    """A row-by-row model of incremental scoring, written from the rules with plain Python loops."""
    con = duckdb.connect()
    for t in ("posts", "votes", "comments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    stored: list[dict] = []
    for ts1, ts2 in windows:
        horizon = min(r["creationdate"] for r in stored).isoformat(" ") if stored else ts1
        events = [dict(user_id=u, creationdate=c, postid=p, action=a, score=s)
                  for u, c, p, a, s in _events_model(con, ts1, ts2, horizon)]
        if not events:
            continue
        d0 = min(e["creationdate"].date() for e in events)
        d1 = max(e["creationdate"].date() for e in events)
        first: dict = {}
        active: dict = {}
        for r in stored:
            first[r["user_id"]] = min(first.get(r["user_id"], r["creationdate"]), r["creationdate"])
        for e in events:
            first[e["user_id"]] = min(first.get(e["user_id"], e["creationdate"]), e["creationdate"])
            active.setdefault(e["user_id"], set()).add(e["creationdate"].date())
        rows = list(events)
        for u, f in first.items():
            d = d0
            while d <= d1:
                if d > f.date() and d not in active.get(u, set()):
                    rows.append(dict(user_id=u, creationdate=dt.datetime.combine(d, dt.time()), postid=None,
                                     action="idle", score=0))
                d += dt.timedelta(days=1)
        seeds = {}
        for r in stored:
            if r["creationdate"] < dt.datetime.fromisoformat(ts1):
                key = (r["creationdate"], r["rwn"])
                if r["user_id"] not in seeds or key > seeds[r["user_id"]][0]:
                    seeds[r["user_id"]] = (key, r["tot"], -r["tot_idle_score"])
        new = []
        by_user: dict = {}
        for r in rows:
            by_user.setdefault(r["user_id"], []).append(r)
        for u, rs in by_user.items():
            rs.sort(key=lambda r: (r["creationdate"], r["postid"] is None, r["postid"] or 0, r["action"]))
            _, tot, k = seeds.get(u, (None, 0, 0))
            for i, r in enumerate(rs, start=1):
                pen = 0
                if r["action"] == "idle":
                    k += 1
                    if k == 30:
                        pen, k = 5, 0
                else:
                    k = 0
                tot = max(0, tot + r["score"] - pen)
                new.append(dict(r, tot=tot, idle_score=-1 if r["action"] == "idle" else 0, tot_idle_score=-k, rwn=i))
        have = {(r["user_id"], r["creationdate"].date()) for r in stored}
        stored += [r for r in new if (r["user_id"], r["creationdate"].date()) not in have]
    return sorted((r["user_id"], r["creationdate"], r["action"], r["score"], r["tot"], r["tot_idle_score"]) for r in stored)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_incremental_windows_match_row_by_row_model(spark, scale):
    root = data_dir(scale)
    got = scoring_jobs.score_windows_incremental(spark, root).collect()
    expected = model_windows(root, scoring_jobs.MONTHLY_WINDOWS)
    assert sorted((r["user_id"], r["creationdate"], r["action"], r["score"], r["tot"], r["tot_idle_score"])
                  for r in got) == expected
    latest = {r["user_id"]: (r["creationdate"], r["tot"]) for r in scoring.latest_scores(
        spark.createDataFrame(got, scoring.HISTORY_SCHEMA)).collect()}
    newest: dict = {}
    for r in got:
        if r["user_id"] not in newest or (r["creationdate"], r["rwn"]) > newest[r["user_id"]][0]:
            newest[r["user_id"]] = ((r["creationdate"], r["rwn"]), r["tot"])
    assert latest == {u: (k[0], tot) for u, (k, tot) in newest.items()}


def test_hot_member_split_over_many_slices_matches_loop(spark):
    # One member with most of the rows, spread over many range partitions (made-up events).
    start = dt.datetime(2020, 1, 1, 10)
    rows = []
    for i in range(3000):
        day = start + dt.timedelta(days=(i * 7) % 400, minutes=i)
        if i % 5:
            rows.append((7, day, i, "commented" if i % 3 else "asked", 2 if i % 3 else 3))
    rows += [(8, start, 1, "voted", 1), (8, start + dt.timedelta(days=399), 2, "voted", 1)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(16)
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        got = _score(spark, events, ts1="2020-01-01").filter("user_id = 7").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = sorted((r["rwn"], r["action"], r["tot"], r["tot_idle_score"]) for r in got)
    active_days = {r[1].date() for r in rows if r[0] == 7}
    idle = [(7, dt.datetime.combine(d, dt.time()), None, "idle", 0)
            for d in (start.date() + dt.timedelta(days=n) for n in range(400))
            if d > min(active_days) and d not in active_days]
    mine = sorted([r for r in rows if r[0] == 7] + idle,
                  key=lambda r: (r[1], r[2] is None, r[2] or 0, r[3]))
    tot = k = 0
    expected = []
    for i, r in enumerate(mine, start=1):
        pen = 0
        if r[3] == "idle":
            k += 1
            if k == 30:
                pen, k = 5, 0
        else:
            k = 0
        tot = max(0, tot + r[4] - pen)
        expected.append((i, r[3], tot, -k))
    assert got == expected


def test_seeded_member_with_long_idle_runs_over_many_slices_matches_loop(spark):
    # Made-up events: member 5 continues a stored total of 12 and a 25-day idle streak; its
    # events come in bursts with idle runs of up to 95 days, spread over many range partitions.
    start = dt.datetime(2021, 3, 1, 9)
    rows, day = [], 0
    for burst in range(40):
        for j in range(burst % 4 + 1):
            rows.append((5, start + dt.timedelta(days=day, minutes=j), burst * 10 + j, "voted" if j % 2 else "asked",
                         1 if j % 2 else 3))
        day += (burst * 37) % 96 + 1
    last = start + dt.timedelta(days=day)
    rows += [(6, start, 1, "voted", 1), (6, last, 2, "voted", 1)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA).repartition(8)
    seed = spark.createDataFrame(
        [(5, ts("2021-02-20 00:00:00"), None, "idle", 0, 12, -1, -25, 3)], scoring.HISTORY_SCHEMA
    )
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        got = _score(spark, events, seed, ts1="2021-03-01").filter("user_id = 5").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = sorted((r["rwn"], r["creationdate"], r["action"], r["tot"], r["tot_idle_score"]) for r in got)
    active_days = {r[1].date() for r in rows if r[0] == 5}
    idle = [(5, dt.datetime.combine(d, dt.time()), None, "idle", 0)
            for d in (start.date() + dt.timedelta(days=n) for n in range((last - start).days + 1))
            if d not in active_days]
    mine = sorted([r for r in rows if r[0] == 5] + idle, key=lambda r: (r[1], r[2] is None, r[2] or 0, r[3]))
    tot, k = 12, 25
    expected = []
    for i, r in enumerate(mine, start=1):
        pen = 0
        if r[3] == "idle":
            k += 1
            if k == 30:
                pen, k = 5, 0
        else:
            k = 0
        tot = max(0, tot + r[4] - pen)
        expected.append((i, r[1], r[3], tot, -k))
    assert got == expected
    assert any(r[3] == 0 for r in expected) and any(r[4] == -29 for r in expected)


def test_member_state_rebuilt_after_an_append_that_stored_none(spark):
    from strata.sources import read_tables

    root = data_dir("sf0.001")
    t = read_tables(spark, root, ("posts", "votes", "comments"))
    posts, votes, comments = t["posts"], t["votes"], t["comments"]
    path = new_run_dir(spark, "score_history")
    first, second, third = scoring_jobs.MONTHLY_WINDOWS
    scoring.score_window(spark, posts, votes, comments, *first, path)
    # The second month is appended without its member state, as when a run stops between the two.
    history = scoring.read_history(spark, path)
    scoring.append_new_days(spark, path, scoring.score_window_rows(posts, votes, comments, *second, history))
    scoring.score_window(spark, posts, votes, comments, *third, path)
    stored = scoring.read_history(spark, path)
    got = sorted((r["user_id"], r["creationdate"], r["action"], r["score"], r["tot"], r["tot_idle_score"])
                 for r in stored.collect())
    assert got == model_windows(root, scoring_jobs.MONTHLY_WINDOWS)
    state = scoring.history_state(spark, path)
    assert sorted(state.collect()) == sorted(scoring.member_state(stored).collect())


def test_an_append_that_stopped_halfway_is_redone(spark):
    path = new_run_dir(spark, "score_history")
    rows = [(1, ts(f"2020-01-0{d} 0{h}:00:00"), 7, "voted", 1, h, 0, 0, h) for d in (1, 2) for h in (1, 2, 3)]
    scored = spark.createDataFrame(rows, scoring.HISTORY_SCHEMA)
    scoring.append_new_days(spark, path, scored.filter("creationdate < '2020-01-02'"))
    # Half of the second day's rows, in a part whose write was never completed.
    half = f"{path}/part=stopped"
    scored.filter("creationdate = '2020-01-02 01:00:00'").withColumn("month", F.lit("2020-01")).write \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("month").parquet(half)
    assert scoring.read_history(spark, path).count() == 3
    for _ in range(2):
        scoring.append_new_days(spark, path, scored)
        assert sorted(scoring.read_history(spark, path).collect()) == sorted(scored.collect())
