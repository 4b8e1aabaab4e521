"""Streamed scores equal scoring all at once, however the events arrive (events made up for the tests)."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from strata.jobs import scoring as scoring_jobs
from strata.operators import day_scores
from strata.operators.scoring import ScoreRules
from strata.session import new_run_dir
from strata.sources import read_tables
from strata.streaming import scores

SCHEMAS = {
    "posts": "id bigint, parentid bigint, acceptedanswerid bigint, owneruserid bigint, creationdate timestamp_ntz",
    "votes": "id bigint, postid bigint, userid bigint, creationdate timestamp_ntz",
    "comments": "id bigint, postid bigint, userid bigint, creationdate timestamp_ntz",
}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _events():
    """Questions, later answers of which some are accepted before they arrive, votes and comments with odd values."""
    rng = random.Random(4)
    when = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 400))
    member = lambda: rng.choice([1, 1, 1, 2, 3, 4, 0, -1, None])
    posts = [(i, 0, rng.choice([0, None, 100 + i, 101]), member(), when()) for i in range(1, 40)]
    posts += [(100 + i, rng.randrange(1, 40), None, member(), when()) for i in range(60)]
    marks = lambda n: [(i, rng.choice([5, 5, 0]), member(), rng.choice([when(), when(), None])) for i in range(n)]
    return {"posts": posts, "votes": marks(60), "comments": marks(50)}


def _arrive(spark, batches):
    run = new_run_dir(spark, "test_score_stream")
    for batch in batches:
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(batch[name], schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        sources = {name: (f"{run}/{name}", spark.createDataFrame([], schema).schema) for name, schema in SCHEMAS.items()}
        history = scores.score_stream(spark, sources, f"{run}/history", f"{run}/checkpoint", max_files=1)
    return _rows(history)


def _walk(events):
    """Totals by a plain loop over every day of a member."""
    accepted = {p[2] for p in events["posts"] if p[2]}
    points = [(p[3], p[4], 3 if p[1] == 0 else 10 if p[0] in accepted else 5) for p in events["posts"]]
    points += [(v[2], v[3], n) for name, n in (("votes", 1), ("comments", 2)) for v in events[name] if v[1] > 0]
    points = [(m, t.date(), n) for m, t, n in points if m and m > 0 and t]
    out = []
    for member in {p[0] for p in points}:
        own = {}
        for m, day, n in points:
            if m == member:
                own.setdefault(day, []).append(n)
        tot = idle = 0
        day = min(own)
        while day <= max(own):
            if day in own:
                tot, idle = tot + sum(own[day]), 0
                out.append((member, day, len(own[day]), tot))
            else:
                idle += 1
                if idle == 30:
                    tot, idle = max(0, tot - 5), 0
            day += dt.timedelta(days=1)
    return sorted(out)


def test_order_and_size_of_batches_do_not_matter(spark):
    events = _events()
    want = _walk(events)
    tables = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in events.items()}
    assert _rows(day_scores.score_days(day_scores.points(**tables))) == want
    assert _arrive(spark, [events]) == want
    late_first = [{name: rows[k::2][::-1] for name, rows in events.items()} for k in (1, 0)]
    nothing = {name: [] for name in SCHEMAS}
    assert _arrive(spark, [*late_first, nothing]) == want


def test_days_agree_with_the_scored_window(spark):
    """The last row of each day in the window's full history, idle days included."""
    root = data_dir("sf0.001")
    window = scoring_jobs.score_window(spark, root).withColumn("day", F.to_date("creationdate"))
    rows = window.groupBy("user_id", "day").agg(F.max(F.struct("rwn", "tot", "tot_idle_score")).alias("r"))
    want = _rows(rows.select("user_id", "day", "r.tot", "r.tot_idle_score"))
    inside = (F.col("creationdate") >= "2014-01-01") & (F.col("creationdate") < "2014-04-01")
    tables = read_tables(spark, root, tuple(SCHEMAS))
    acceptances = tables["posts"].filter("creationdate >= '2014-04-01'").withColumn("owneruserid", F.lit(0))
    tables = {name: df.filter(inside) for name, df in tables.items()}
    tables["posts"] = tables["posts"].unionByName(acceptances)
    days = day_scores.score_days(day_scores.points(**tables))
    assert _rows(day_scores.totals_on(days, rows)) == want and len(want) > 100


@pytest.mark.parametrize("gaps", [[], [1], [31, 30, 32, 400, 1, 61]])
def test_running_totals(gaps):
    days = np.cumsum([100, *gaps])
    earned = np.arange(1, len(days) + 1) * 3
    tot, want = 0, []
    for i, n in enumerate(earned):
        lost = 5 * ((days[i] - days[i - 1] - 1) // 30) if i else 0
        tot = max(0, tot - lost) + n
        want.append(tot)
    assert scores.running_totals(days, earned, ScoreRules()).tolist() == want


class _State:
    """Stands in for Spark's state of one key."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_members_that_share_a_state_are_scored_apart():
    state, update = _State(), scores._update(ScoreRules())
    frame = lambda *rows: pd.DataFrame(rows, columns=["user_id", "day", "events", "score"])
    changed = lambda *frames: [tuple(map(int, r)) for f in update((0,), iter(frames), state) for r in f.itertuples(index=False)]
    assert changed(frame((2, 9, 1, 5), (1, 7, 1, 3)), frame((2, 5, 1, 1), (2, 9, 2, 2))) == [(1, 7, 1, 3, 1), (2, 5, 1, 1, 1), (2, 9, 3, 8, 1)]
    assert changed(frame((2, 6, 1, 10))) == [(2, 6, 1, 11, 2), (2, 9, 3, 18, 2)]
