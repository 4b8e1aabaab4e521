"""Member scores kept current while posts, votes and comments arrive as streams.

Members' days with events are held in Spark's keyed state, those of up to 32 members with
neighbouring ids together, as every key costs a call of Python. New events change only the members
they belong to, from the earliest day they fall on: those days are appended to the stored history as
a new revision. So late events need no special care, and neither the order nor the
size of the batches matters. State, progress and files are committed together by Spark: a
stopped run resumes without losing or repeating anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.operators.day_scores import points
from strata.operators.scoring import ScoreRules
from strata.streaming.ingest import file_stream

_SUMS = "user_id bigint, day int, events bigint, score bigint"
_CHANGES = "user_id bigint, day int, events bigint, tot bigint, revision bigint"
_STORED = "user_id bigint, day date, events bigint, tot bigint, revision bigint"


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the points of a member and day before they are sent on, so that no member floods a task."""
    for batch in batches:
        sums = pa.Table.from_batches([batch]).group_by(["user_id", "day"]).aggregate([("events", "sum"), ("score", "sum")])
        sums = sums.select(["user_id", "day", "events_sum", "score_sum"]).rename_columns(["user_id", "day", "events", "score"])
        yield from sums.to_batches()


def running_totals(days: np.ndarray, scores: np.ndarray, rules: ScoreRules) -> np.ndarray:
    """A member's total after each of their days with events, given in order."""
    lost = (np.diff(days, prepend=days[:1]) - 1).clip(0) // rules.idle_days * rules.penalty
    sums = np.cumsum(scores - lost)
    return sums - np.minimum.accumulate(np.minimum(sums - scores, 0))


def _update(rules: ScoreRules):
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held, revision = state.get if state.exists else (b"", 0)
        new = np.concatenate([f[["user_id", "day", "events", "score"]].to_numpy(np.int64).T for f in frames], axis=1)
        rows = np.concatenate([np.frombuffer(held, np.int64).reshape(4, -1), new], axis=1)
        rows = rows[:, np.lexsort((rows[1], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[:2], prepend=-1).any(axis=0))
        (member, day), (events, score) = rows[:2, starts], np.add.reduceat(rows[2:], starts, axis=1)
        state.update((np.vstack([member, day, events, score]).tobytes(), revision + 1))
        new = new[:, np.lexsort((new[1], new[0]))]
        changed, totals = [], []
        for user, since in new[:2, np.flatnonzero(np.diff(new[0], prepend=-1))].T:
            start, end = np.searchsorted(member, (user, user + 1))
            kept = np.searchsorted(day[start:end], since)
            changed.append(np.arange(start + kept, end))
            totals.append(running_totals(day[start:end], score[start:end], rules)[kept:])
        at = np.concatenate(changed)
        yield pd.DataFrame({
            "user_id": member[at], "day": day[at], "events": events[at], "tot": np.concatenate(totals), "revision": revision + 1,
        })

    return update


def score_stream(
    spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], history: str, checkpoint: str,
    max_files: int | None = None, rules: ScoreRules = ScoreRules(),
) -> DataFrame:
    """Scores what has arrived in ``sources`` (posts, votes, comments) since the last run; returns the history.

    A day that is not over yet is stored as far as it is known, and corrected like any other.
    See ``read_days`` for the columns.
    """
    streams = {name: file_stream(spark, path, schema, max_files) for name, (path, schema) in sources.items()}
    earned = points(streams["posts"], streams["votes"], streams["comments"], rules)
    changes = (
        earned.withColumn("day", F.unix_date("day")).mapInArrow(_summed, _SUMS)
        .withColumn("members", F.shiftright("user_id", 5)).groupBy("members")
        .applyInPandasWithState(_update(rules), _CHANGES, "days binary, revision bigint", "append", GroupStateTimeout.NoTimeout)
    )
    query = (
        changes.withColumn("day", F.date_from_unix_date("day")).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(history)
    )
    query.awaitTermination()
    return read_days(spark, history)


def read_days(spark: SparkSession, history: str) -> DataFrame:
    """user_id, day, events, tot: the latest revision of every stored day with events."""
    latest = F.max(F.struct("revision", "events", "tot")).alias("_r")
    return spark.read.schema(_STORED).parquet(history).groupBy("user_id", "day").agg(latest).select("user_id", "day", "_r.events", "_r.tot")
