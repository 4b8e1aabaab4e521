"""Incremental member scoring: points per event, idle-day penalties, and a stored history.

Per window [ts1, ts2):

1. Events: questions, answers (accepted or not), votes and comments, one filter and
   projection each, unioned.
2. Idle runs: for every current or past member, the days of the calendar (first to last event
   day of the window) after the member first appears and without an event of theirs. They are
   kept as runs of consecutive days (one row each), found from the member's sorted active days
   with array functions; the set is bounded by the window's length, not by the activity.
3. Running score: a recurrence (idle counter reset by activity, -5 on every 30th idle day in
   a row, total floored at 0) that has a closed form as running sums and a running minimum per
   member in time order, so it needs neither recursion nor a Python UDF:

   * S = seed_tot + running sum of (score - penalty), penalty 5 on idle days whose streak
     k is a multiple of 30, where k counts idle days since the last event (or the stored streak)
   * tot = S - least(0, running min of S), tot_idle_score = -(k mod 30)

   The scan runs over events and idle runs, not idle days: within a run the streak, penalties,
   total and minimum follow from the run's length and the state before it, so each run is
   expanded into its days only in the final, narrow projection. The closed form needs
   non-negative scores and seed totals.
4. Append: only member-days not stored yet are appended, so a rerun adds nothing. An append
   counts once it is complete. Its rows are partitioned by month, so the check reads only the
   months the window touches.
5. Member state: each member's first time and latest stored row, kept beside the history and
   versioned by the appends that the history consists of. A window that follows everything stored takes
   its seeds from it, so the cost of a window does not grow with the stored history.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import ntz, with_one_row
from strata.session import written


@dataclass(frozen=True)
class ScoreRules:
    """Points per action, and the idle penalty."""

    asked: int = 3
    accepted_answer: int = 10
    not_accepted_answer: int = 5
    voted: int = 1
    commented: int = 2
    idle_days: int = 30
    penalty: int = 5

    def __post_init__(self):
        for v in (self.asked, self.accepted_answer, self.not_accepted_answer, self.voted, self.commented, self.penalty):
            if v < 0:
                raise ValueError("scores and penalty must not be negative for the running-total formula")


IDLE = "idle"
EVENT_COLUMNS = ("user_id", "creationdate", "postid", "action", "score")
HISTORY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("creationdate", T.TimestampNTZType()),
    T.StructField("postid", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("tot", T.LongType()),
    T.StructField("idle_score", T.IntegerType()),
    T.StructField("tot_idle_score", T.IntegerType()),
    T.StructField("rwn", T.LongType()),
])
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)


def _event(df: DataFrame, user: str, post: str, action: Column | str, score: Column | int) -> DataFrame:
    return df.select(
        F.col(user).cast("bigint").alias("user_id"), "creationdate", F.col(post).cast("bigint").alias("postid"),
        (F.lit(action) if isinstance(action, str) else action).alias("action"),
        (F.lit(score) if isinstance(score, int) else score).cast("int").alias("score"),
    )


def answer_acceptance(posts: DataFrame, horizon: Column) -> DataFrame:
    """_aid: distinct answer ids named as accepted by a post created at or after ``horizon``."""
    return posts.filter((F.col("creationdate") >= horizon) & (F.col("acceptedanswerid") > 0)) \
        .select(F.col("acceptedanswerid").alias("_aid")).distinct()


def score_events(
    posts: DataFrame, votes: DataFrame, comments: DataFrame, ts1: str, ts2: str,
    horizon: Column | None = None, rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """user_id, creationdate, postid, action, score: point-earning events in [ts1, ts2).

    Needs user and post ids above 0. Questions have parentid 0 and answers parentid above 0;
    an answer is accepted when a post created at or after ``horizon`` (default ts1) names it.
    """
    horizon = ntz(ts1) if horizon is None else horizon
    cd = F.col("creationdate")
    win = (cd >= ntz(ts1)) & (cd < ntz(ts2))
    p = posts.filter(win & (F.col("owneruserid") > 0) & (F.col("id") > 0))
    asked = _event(p.filter(F.col("parentid") == 0), "owneruserid", "id", "asked", rules.asked)
    answers = p.filter(F.col("parentid") > 0).join(
        answer_acceptance(posts, horizon), F.col("id") == F.col("_aid"), "left"
    )
    accepted = F.col("_aid").isNotNull()
    answered = _event(
        answers, "owneruserid", "id",
        F.when(accepted, "accepted answer").otherwise("not accepted answer"),
        F.when(accepted, rules.accepted_answer).otherwise(rules.not_accepted_answer),
    )
    voted = _event(votes.filter(win & (F.col("userid") > 0) & (F.col("postid") > 0)), "userid", "postid", "voted", rules.voted)
    commented = _event(
        comments.filter(win & (F.col("userid") > 0) & (F.col("postid") > 0)), "userid", "postid", "commented", rules.commented
    )
    return asked.unionByName(answered).unionByName(voted).unionByName(commented)


def prior_state(history: DataFrame | None, ts1: str) -> DataFrame | None:
    """user_id, first_ts, seed_tot, seed_k from the stored history (one grouped aggregation).

    The seed is each member's latest stored row before ``ts1`` by (creationdate, rwn).
    """
    if history is None:
        return None
    before = F.col("creationdate") < ntz(ts1)
    last = F.max(F.when(before, F.struct("creationdate", "rwn", "tot", "tot_idle_score")))
    return history.groupBy("user_id").agg(F.min("creationdate").alias("first_ts"), last.alias("_last")).select(
        "user_id", "first_ts",
        F.coalesce(F.col("_last.tot"), F.lit(0)).cast("bigint").alias("seed_tot"),
        F.coalesce(-F.col("_last.tot_idle_score"), F.lit(0)).cast("bigint").alias("seed_k"),
    )


STATE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("last_rwn", T.LongType()),
    T.StructField("tot", T.LongType()),
    T.StructField("tot_idle_score", T.IntegerType()),
])


def fold_states(states: DataFrame) -> DataFrame:
    """Per member: the earliest first_ts and the latest row by (last_ts, last_rwn) of ``states``."""
    last = F.max(F.struct("last_ts", "last_rwn", "tot", "tot_idle_score"))
    return states.groupBy("user_id").agg(F.min("first_ts").alias("first_ts"), last.alias("_l")).select(
        "user_id", "first_ts", "_l.last_ts", "_l.last_rwn", "_l.tot", "_l.tot_idle_score"
    )


def member_state(history: DataFrame) -> DataFrame:
    """user_id, first_ts, last_ts, last_rwn, tot, tot_idle_score: first time and latest row per member."""
    return fold_states(history.select(
        "user_id", F.col("creationdate").alias("first_ts"), F.col("creationdate").alias("last_ts"),
        F.col("rwn").alias("last_rwn"), "tot", "tot_idle_score",
    ))


def prior_from_state(state: DataFrame) -> DataFrame:
    """The seeds of ``prior_state`` from a member state whose rows all precede the window."""
    return state.select(
        "user_id", "first_ts",
        F.coalesce(F.col("tot"), F.lit(0)).cast("bigint").alias("seed_tot"),
        F.coalesce(-F.col("tot_idle_score"), F.lit(0)).cast("bigint").alias("seed_k"),
    )


def idle_stretches(events: DataFrame, prior: DataFrame | None) -> DataFrame:
    """user_id, creationdate, _len, _k0: one row per run of consecutive idle days of a member.

    Idle days are the calendar days (first to last event day of the window) after the member
    first appears and without an event of theirs. The runs lie before the member's first active
    day, between two active days, and after the last one; they come from the sorted set of
    active days with array functions, so no idle day is materialised here. ``creationdate`` is
    midnight of the run's first day, ``_len`` its number of days and ``_k0`` the idle streak it
    continues (the stored streak for a leading run, otherwise 0, as an event precedes it).
    """
    day = F.to_date("creationdate")
    bounds = events.agg(F.min(day).alias("_d0"), F.max(day).alias("_d1"))
    per_user = events.groupBy("user_id").agg(
        F.sort_array(F.collect_set(day)).alias("_days"), F.min("creationdate").alias("_first_new")
    )
    if prior is not None:
        users = per_user.join(prior.select("user_id", "first_ts", "seed_k"), "user_id", "full")
        first = F.least(F.col("_first_new"), F.col("first_ts"))
        seed_k = F.coalesce(F.col("seed_k"), F.lit(0))
    else:
        users = per_user
        first = F.col("_first_new")
        seed_k = F.lit(0)
    days = F.coalesce(F.col("_days"), F.array().cast("array<date>"))
    start = F.greatest(F.col("_d0"), F.date_add(F.to_date(first), 1))
    n = F.size(days)

    # Run i lies after active day i - 1 and before active day i (i = 0 .. n).
    def run(i: Column) -> Column:
        lo = F.when(i == 0, start).otherwise(F.greatest(start, F.date_add(F.get(days, i - 1), 1)))
        hi = F.when(i == n, F.col("_d1")).otherwise(F.date_sub(F.get(days, i), 1))
        return F.struct(lo.alias("lo"), hi.alias("hi"), F.when(i == 0, seed_k).otherwise(0).alias("k0"))

    runs = F.filter(F.transform(F.sequence(F.lit(0), n), run), lambda r: r["lo"] <= r["hi"])
    return with_one_row(users, bounds).select("user_id", F.explode(runs).alias("_r")).select(
        "user_id", F.col("_r.lo").cast("timestamp_ntz").alias("creationdate"),
        (F.datediff(F.col("_r.hi"), F.col("_r.lo")) + 1).cast("bigint").alias("_len"),
        F.col("_r.k0").cast("bigint").alias("_k0"),
    )


SEED_TIME = "0001-01-01 00:00:00"


def running_score(
    events: DataFrame, stretches: DataFrame, prior: DataFrame | None, rules: ScoreRules = ScoreRules()
) -> DataFrame:
    """The scored rows: events and idle days with rwn, tot, idle_score, tot_idle_score per member.

    The scan runs over a compressed sequence per member: one row per event (width 1), one row
    per idle run (width = its days, value = minus its penalties, which depend only on the run's
    length and the streak it continues) and a leading zero-width row holding the stored total.
    Running sums of width and value and the running minimum of the total are segmented scans
    over balanced range partitions of (member, time): each partition scans its slice of a member
    locally, and a member that spans several partitions takes the sums and minimum of its earlier
    slices from a carry table with at most one row per partition. So a member with a large share
    of the rows is scored by many tasks, and the carry table is broadcast with a proven bound.
    The partitions are stored once, and scans and carries read the same ones: range boundaries
    are sampled, so computing them a second time could cut members elsewhere.

    Idle days are only expanded in the last, narrow step, from closed forms within a run:
    day i of a run continuing streak k0 has streak k0 + i, loses ``penalty`` each time the
    streak passes a multiple of ``idle_days``, and its running minimum is the lower of the
    minimum before the run and its own total (totals only fall inside a run).
    """
    idle_days, penalty = F.lit(rules.idle_days), F.lit(rules.penalty)
    pen_count = ((F.col("_k0") + F.col("_len")) / idle_days).cast("bigint") - (F.col("_k0") / idle_days).cast("bigint")
    parts = [
        events.select("user_id", "creationdate", "postid", "action", "score",
                      F.lit(1).cast("bigint").alias("_w"), F.col("score").cast("bigint").alias("_v"),
                      F.lit(0).cast("bigint").alias("_k0")),
        stretches.select("user_id", "creationdate", F.lit(None).cast("bigint").alias("postid"),
                         F.lit(IDLE).alias("action"), F.lit(0).alias("score"), F.col("_len").alias("_w"),
                         (-penalty * pen_count).cast("bigint").alias("_v"), "_k0"),
    ]
    if prior is not None:
        parts.append(prior.filter(F.col("seed_tot") > 0).select(
            "user_id", ntz(SEED_TIME).alias("creationdate"), F.lit(None).cast("bigint").alias("postid"),
            F.lit(None).cast("string").alias("action"), F.lit(0).alias("score"), F.lit(0).cast("bigint").alias("_w"),
            F.col("seed_tot").cast("bigint").alias("_v"), F.lit(0).cast("bigint").alias("_k0"),
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    order = [F.col("creationdate").asc(), F.col("postid").asc_nulls_last(), F.col("action").asc()]
    slices = written(
        rows.repartitionByRange(F.col("user_id"), *order).withColumn("_pid", F.spark_partition_id()), "score-slices"
    )
    local = Window.partitionBy("_pid", "user_id").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    scanned = slices.withColumn("_lw", F.sum("_w").over(upto)).withColumn("_ls", F.sum("_v").over(upto)) \
        .withColumn("_lm", F.min("_ls").over(before))

    earlier = Window.partitionBy("user_id").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.groupBy("_pid", "user_id").agg(
        F.sum("_w").alias("_tw"), F.sum("_v").alias("_tv"), F.min("_ls").alias("_mn")
    )
    summary = summary.withColumn("_ow", F.sum("_tw").over(earlier)).withColumn("_os", F.sum("_tv").over(earlier))
    carry = summary.withColumn("_cm", F.min(F.coalesce(F.col("_os"), F.lit(0)) + F.col("_mn")).over(earlier)) \
        .filter(F.col("_ow").isNotNull()).select("_pid", "user_id", "_ow", "_os", "_cm")
    joined = scanned.join(F.broadcast(carry), ["_pid", "user_id"], "left").filter(F.col("_w") > 0)

    offset = F.coalesce(F.col("_os"), F.lit(0))
    width = F.coalesce(F.col("_ow"), F.lit(0)) + F.col("_lw")
    total = offset + F.col("_ls")
    low_before = F.least(F.col("_cm"), offset + F.col("_lm"))
    is_idle = F.col("action") == IDLE
    i = F.col("_i")
    streak = F.col("_k0") + i
    idle_total = total - F.col("_v") - penalty * (
        (streak / idle_days).cast("bigint") - (F.col("_k0") / idle_days).cast("bigint")
    )
    tot = F.when(is_idle, idle_total).otherwise(total)
    return joined.select(
        "*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_w"))).alias("_i")
    ).select(
        "user_id",
        F.when(is_idle, F.date_add(F.to_date("creationdate"), (i - 1).cast("int")).cast("timestamp_ntz"))
        .otherwise(F.col("creationdate")).alias("creationdate"),
        "postid", "action", "score",
        (tot - F.least(F.lit(0), F.least(low_before, tot))).cast("bigint").alias("tot"),
        F.when(is_idle, -1).otherwise(0).cast("int").alias("idle_score"),
        F.when(is_idle, -F.pmod(streak, idle_days)).otherwise(0).cast("int").alias("tot_idle_score"),
        (width - F.col("_w") + i).cast("bigint").alias("rwn"),
    )


def score_window_rows(
    posts: DataFrame, votes: DataFrame, comments: DataFrame, ts1: str, ts2: str,
    history: DataFrame | None = None, rules: ScoreRules = ScoreRules(), state: DataFrame | None = None,
) -> DataFrame:
    """The scored rows of one window, continuing from ``history`` (None when nothing is stored).

    ``state``, the member state of ``history`` (see ``member_state``), may be given when every
    stored row precedes ``ts1``; seeds and horizon then come from it instead of the history.
    """
    if history is None:
        horizon = ntz(ts1)
        prior = None
    elif state is not None:
        horizon = F.coalesce(state.agg(F.min("first_ts")).scalar(), ntz(ts1))
        prior = prior_from_state(state)
    else:
        horizon = F.coalesce(history.agg(F.min("creationdate")).scalar(), ntz(ts1))
        prior = prior_state(history, ts1)
    events = score_events(posts, votes, comments, ts1, ts2, horizon, rules)
    return running_score(events, idle_stretches(events, prior), prior, rules)


def _month(col: str = "creationdate") -> Column:
    return F.date_format(F.col(col), "yyyy-MM")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was completed."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(f.getPath().getParent().toString()) for f in found or [])


_PARTS = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("part", T.StringType()), T.StructField("month", T.StringType())])


def _read_parts(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    return spark.read.schema(_PARTS).option("basePath", path).parquet(*parts)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored score history, or None when nothing is stored yet."""
    parts = committed(spark, f"{path}/part=*")
    return _read_parts(spark, path, parts).select(*HISTORY_COLUMNS) if parts else None


def append_new_days(spark: SparkSession, path: str, scored: DataFrame) -> DataFrame | None:
    """Appends the rows whose member-day is not stored yet, so a rerun appends nothing.

    Returns what was appended, or None if the window has no rows. Every append is a part of its own,
    by month, and counts only once it is complete. So one that stopped halfway leaves nothing
    behind that a rerun would take for stored days.

    Beyond the first part, ``scored`` is written beside the history before it is compared with the
    stored months, so that it is computed once.
    """
    parts = committed(spark, f"{path}/part=*")
    new = scored.select(*HISTORY_COLUMNS)
    if parts:
        staged = f"{path}_staging/{uuid.uuid4().hex[:12]}"
        new.write.parquet(staged)
        new = spark.read.schema(HISTORY_SCHEMA).parquet(staged)
        first, last = new.agg(F.min(_month()), F.max(_month())).first()
        if first is None:
            return None
        have = _read_parts(spark, path, parts).filter(F.col("month").between(first, last))
        days = have.select("user_id", F.to_date("creationdate").alias("_day")).distinct()
        new = new.withColumn("_day", F.to_date("creationdate")).join(days, ["user_id", "_day"], "left_anti").drop("_day")
    part = f"{path}/part={uuid.uuid4().hex[:12]}"
    new.withColumn("month", _month()).write.partitionBy("month").parquet(part)
    return _read_parts(spark, path, [part]).select(*HISTORY_COLUMNS)


def _history_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the history's parts; any append adds one, so it changes the digest."""
    parts = [p.rsplit("=", 1)[1] for p in committed(spark, f"{path}/part=*")]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:20]


def _stored_state(spark: SparkSession, path: str, fingerprint: str) -> DataFrame | None:
    """The committed member state written for the history with ``fingerprint``, if any."""
    found = committed(spark, f"{path}_state/{fingerprint}-*")
    return spark.read.schema(STATE_SCHEMA).parquet(found[0]) if found else None


def _store_state(spark: SparkSession, path: str, fingerprint: str, state: DataFrame) -> DataFrame:
    where = f"{path}_state/{fingerprint}-{uuid.uuid4().hex[:8]}"
    state.write.parquet(where)
    return spark.read.schema(STATE_SCHEMA).parquet(where)


def history_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The member state of the stored history: read from its state folder, or built and stored.

    A state folder is named by the history's fingerprint and only read once committed, so a
    state left behind by an interrupted run never stands for a history it does not describe.
    """
    history = read_history(spark, path)
    if history is None:
        return None
    fingerprint = _history_fingerprint(spark, path)
    state = _stored_state(spark, path, fingerprint)
    return state if state is not None else _store_state(spark, path, fingerprint, member_state(history))


def score_window(
    spark: SparkSession, posts: DataFrame, votes: DataFrame, comments: DataFrame,
    ts1: str, ts2: str, history_path: str, rules: ScoreRules = ScoreRules(),
) -> None:
    """Scores one window from the history at ``history_path`` and appends its new member-days.

    Beside the history a member state (first time and latest row per member) is kept, one
    version per history fingerprint. When every stored row precedes the window, seeds and
    horizon come from that state, so a window costs its own size plus the member count, not
    the whole history; otherwise they come from the history. After an append the state is
    folded with the appended rows.
    """
    history = read_history(spark, history_path)
    state = history_state(spark, history_path)
    usable = None
    if state is not None:
        latest = state.agg(F.max("last_ts")).first()[0]
        if latest is None or latest < dt.datetime.fromisoformat(ts1):
            usable = state
    rows = score_window_rows(posts, votes, comments, ts1, ts2, history, rules, state=usable)
    gained = append_new_days(spark, history_path, rows)
    if gained is None:
        return
    new = member_state(gained)
    known = new if state is None else fold_states(state.unionByName(new))
    _store_state(spark, history_path, _history_fingerprint(spark, history_path), known)


def latest_scores(history: DataFrame) -> DataFrame:
    """user_id, creationdate, action, tot, tot_idle_score of each member's latest stored row."""
    best = F.max(F.struct("creationdate", "rwn", "action", "tot", "tot_idle_score"))
    return history.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", "b.creationdate", "b.action", "b.tot", "b.tot_idle_score"
    )
