"""What a post went through: its versions over time, and the periods in which it was closed.

A post can hold any share of the revisions, so nothing here walks a post's rows in one task: rows
lie in balanced ranges of post and time, and each range learns from the ones before it what held
at its start. Texts join at the end, by the id of the revision that wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.sequences import global_row_number, last_known
from strata.operators.posts import FIELDS

CLOSED, REOPENED = 10, 11


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: 1, 2, ... within postid, and ``_rn``, its place among all rows."""
    rows = global_row_number(df, ["postid", *order], "_rn")
    firsts = rows.groupBy("postid").agg(F.min("_rn").alias("_first"))
    return rows.join(firsts, "postid").withColumn(name, F.col("_rn") - F.col("_first") + 1).drop("_first")


def post_versions(history: DataFrame, comments: DataFrame) -> DataFrame:
    """Every version of every post: postid, version, valid_from, valid_to, title, body, tags, comments.

    Each time at which a post was revised starts a version, which holds until the next one. Its
    fields are those of the latest revisions so far (by date, then id), null where that wrote null
    or there is none. ``comments`` counts the comments made while the version was valid.
    """
    kind = F.col("posthistorytypeid")
    dated = F.col("postid").isNotNull() & F.col("creationdate").isNotNull()
    rows, field = history.filter(dated & kind.between(1, 9)), (kind - 1) % 3
    revised = rows.groupBy("postid", "creationdate").agg(
        F.first("creationdate").alias("valid_from"), *(F.max(F.when(field == i, F.col("id"))).alias(f"_{name}") for i, name in enumerate(FIELDS))
    )
    said = comments.filter(dated).groupBy("postid", "creationdate").agg(F.count(F.lit(1)).alias("comments"))
    known = ["valid_from", *(f"_{name}" for name in FIELDS)]
    times = revised.join(said, ["postid", "creationdate"], "full")
    versions = last_known(times, "postid", ["creationdate"], known).filter("valid_from is not null").groupBy("postid", "valid_from").agg(
        *(F.max(f"_{name}").alias(f"_{name}") for name in FIELDS), F.coalesce(F.sum("comments"), F.lit(0)).alias("comments")
    )
    numbered = _numbered(versions, ["valid_from"], "version")
    following = numbered.select((F.col("_rn") - 1).alias("_rn"), F.col("postid").alias("_post"), F.col("valid_from").alias("_next"))
    found = numbered.join(following, "_rn", "left").withColumn("valid_to", F.when(F.col("_post") == F.col("postid"), F.col("_next")))
    for name in ("title", "tags", "body"):  # the longest texts last, so that they move once
        texts = rows.filter(field == FIELDS.index(name)).groupBy(F.col("id").alias(f"_{name}")).agg(F.max("text").alias(name))
        found = found.join(texts, f"_{name}", "left")
    return found.select("postid", "version", "valid_from", "valid_to", *FIELDS, "comments")


def closure_periods(history: DataFrame) -> DataFrame:
    """Every closing of a post: postid, period, closed_at, reason, reopened_at, edits, editors.

    Closing a closed post or reopening an open one changes nothing. ``reopened_at`` is null if the
    post stays closed. ``edits`` and ``editors`` count the edits and rollbacks made in between, and
    the members who made them. Copies of a row count once.
    """
    kind = F.col("posthistorytypeid")
    order = ["creationdate", "id"]
    rows = history.filter(F.col("postid").isNotNull() & F.col("creationdate").isNotNull() & kind.between(4, REOPENED)).select(
        "postid", *order, kind.alias("kind"), "userid", F.when(kind == CLOSED, F.col("comment")).alias("reason")
    ).dropDuplicates(["id"])
    switches = rows.filter(F.col("kind") >= CLOSED).withColumn("_was", F.col("kind"))
    before = F.coalesce("_was", F.lit(REOPENED))
    changes = last_known(switches, "postid", order, ["_was"], before=True).filter(F.col("kind") != before).drop("_was")
    state = F.when(F.col("kind") >= CLOSED, F.struct("kind", "id"))
    inside = last_known(
        changes.unionByName(rows.filter(F.col("kind") < CLOSED)).withColumn("_state", state), "postid", order, ["_state"], before=True
    ).filter((F.col("_state.kind") == CLOSED) & (F.col("kind") != CLOSED))
    edit = F.col("kind") < CLOSED
    ended = inside.groupBy(F.col("_state.id").alias("id")).agg(
        F.max(F.when(~edit, F.col("creationdate"))).alias("reopened_at"), F.count(F.when(edit, 1)).alias("edits"),
        F.count_distinct(F.when(edit, F.col("userid"))).alias("editors"),
    )
    closings = _numbered(changes.filter(F.col("kind") == CLOSED), order, "period").join(ended, "id", "left")
    none = F.lit(0).cast("bigint")
    return closings.select(
        "postid", "period", F.col("creationdate").alias("closed_at"), "reason", "reopened_at",
        F.coalesce("edits", none).alias("edits"), F.coalesce("editors", none).alias("editors"),
    )
