"""Milestone timelines of reopened question families.

The history is first shrunk to the families that matter (a semi join through the few reopen
events), then to one row per family and timestamp (a tie group), then to one row per family and
day. Whether a group is shown depends on the groups before it, but only the first group of a day
can be due: it is, when a milestone that is still remembered lies ``gap_days`` back, and it clears
all of those. So the rule is folded over a family's days, of which there are no more than the
calendar has, however large the family is. Texts are joined to the milestones only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import family_key, noon_day

REOPEN = 11
START_TYPES = (1, 2, 3)
RESET_TYPES = (1, 2, 3, 10, 11)
QUESTION = 1
GAP_DAYS = 90

POST_COLUMNS = ("title", "body", "owneruserid", "tags")


def families_with_event(
    history: DataFrame, posts: DataFrame, marker: int = REOPEN, post_columns: tuple[str, ...] = POST_COLUMNS
) -> DataFrame:
    """History rows joined to their post, kept for every family where some joined row has type ``marker``.

    Columns: parentid (the family key), creationdate, posthistorytypeid, postid, posttypeid and the
    post's ``post_columns``. History rows without a post are dropped.
    """
    keyed_posts = posts.select(
        F.col("id").alias("_pid"), family_key("parentid", "id").alias("parentid"), "posttypeid", *post_columns
    )
    marked_posts = history.filter(F.col("posthistorytypeid") == marker).select(F.col("postid").alias("_pid")).distinct()
    families = keyed_posts.join(marked_posts, "_pid", "left_semi").select("parentid").distinct()
    family_posts = keyed_posts.join(families, "parentid", "left_semi")
    rows = history.select("creationdate", "posthistorytypeid", "postid").join(
        family_posts, F.col("postid") == F.col("_pid")
    )
    return rows.select("parentid", "creationdate", "posthistorytypeid", "postid", "posttypeid", *post_columns)


def with_start(rows: DataFrame, start_types=START_TYPES) -> DataFrame:
    """Keeps families that have at least one row of a start type (creation of title, body or tags)."""
    started = rows.filter(F.col("posthistorytypeid").isin(*start_types)).select("parentid").distinct()
    return rows.join(started, "parentid", "left_semi")


def _is_reset() -> Column:
    return (F.col("posttypeid") == QUESTION) & F.col("posthistorytypeid").isin(*RESET_TYPES)


def family_days(rows: DataFrame) -> DataFrame:
    """parentid and ``days``: a family's days in order, with each day's first time and what it holds.

    ``reset`` is true if some group of the day holds a reset row, ``only_resets`` if some group holds
    nothing else. Days are rounded at noon. Rows without a time add no day.
    """
    reset = F.coalesce(_is_reset(), F.lit(False))
    groups = rows.groupBy("parentid", "creationdate").agg(F.max(reset).alias("reset"), F.min(reset).alias("only_resets"))
    days = groups.groupBy("parentid", F.unix_date(noon_day("creationdate")).alias("day")).agg(
        F.min("creationdate").alias("time"), F.max("reset").alias("reset"), F.max("only_resets").alias("only_resets")
    )
    day = F.when(F.col("day").isNotNull(), F.struct("day", "time", "reset", "only_resets"))
    return days.groupBy("parentid").agg(F.array_sort(F.collect_list(day)).alias("days"))


def due_times(days: Column, single_state: bool, gap_days: int) -> Column:
    """The times of the groups that are due: a remembered milestone lies at least ``gap_days`` back.

    A day with a milestone is remembered. Days that are ``gap_days`` old are forgotten, and so is
    every earlier day once a group holds only resets or, with ``single_state``, at any milestone.
    """
    none = F.struct(F.array().cast("array<int>").alias("since"), F.array().cast("array<timestamp_ntz>").alias("due"))

    def step(state: Column, day: Column) -> Column:
        today = F.array(day["day"])
        recent = F.filter(state["since"], lambda r: day["day"] - r < gap_days)
        is_due = F.size(recent) < F.size(state["since"])
        milestone = is_due | day["reset"] | (F.size(state["since"]) == 0)
        alone = F.lit(True) if single_state else day["only_resets"]
        since = F.when(milestone & alone, today).when(milestone, F.concat(recent, today)).otherwise(recent)
        due = F.when(is_due, F.concat(state["due"], F.array(day["time"]))).otherwise(state["due"])
        return F.struct(since.alias("since"), due.alias("due"))

    return F.aggregate(days, none, step)["due"]


def milestone_scan(rows: DataFrame, single_state: bool = False, gap_days: int = GAP_DAYS) -> DataFrame:
    """``rows`` with ``shown``: milestones of each family's timeline.

    The first tie group shows a question's rows of types 1-3; a later group shows its reset
    rows, or all rows when at least ``gap_days`` days have passed since the last milestone.
    """
    found = family_days(rows).select(
        F.col("parentid").alias("_family"), F.get("days", F.lit(0))["time"].alias("_start"),
        due_times(F.col("days"), single_state, gap_days).alias("_due"),
    )
    marks = found.select("_family", F.inline(F.concat(
        F.array(F.struct(F.col("_start").alias("_time"), F.lit(True).alias("is_first"))),
        F.transform("_due", lambda t: F.struct(t.alias("_time"), F.lit(False).alias("is_first"))),
    )))
    same = (rows["parentid"] == marks["_family"]) & rows["creationdate"].eqNullSafe(marks["_time"])
    joined = rows.join(marks, same, "left").drop("_family", "_time")
    start = (F.col("posttypeid") == QUESTION) & F.col("posthistorytypeid").isin(*START_TYPES)
    # Groups without a mark are neither first nor due.
    shown = F.when(F.col("is_first"), start).otherwise(_is_reset() | F.col("is_first").isNotNull())
    return joined.withColumn("shown", F.coalesce(shown, F.lit(False))).withColumn("is_first", F.coalesce("is_first", F.lit(False)))


def reopened_timeline(
    history: DataFrame, posts: DataFrame, history_types: DataFrame, post_types: DataFrame,
    single_state: bool = False,
) -> DataFrame:
    """Milestone rows of every reopened question family, with the type names.

    Every copy of a first-group row is kept; later rows equal in post, type and time show once.
    Rows whose type has no name vanish in the inner lookups (small fixed tables).
    """
    rows = with_start(families_with_event(history, posts, post_columns=()))
    scanned = milestone_scan(rows, single_state).filter(F.col("shown"))
    first = scanned.filter(F.col("is_first"))
    later = scanned.filter(~F.col("is_first")).dropDuplicates(["parentid", "postid", "posthistorytypeid", "creationdate"])
    htypes = history_types.select(F.col("id").alias("posthistorytypeid"), F.col("type").alias("posthistorytype"))
    ptypes = post_types.select(F.col("id").alias("posttypeid"), F.col("type").alias("posttype"))
    named = first.unionByName(later).join(htypes, "posthistorytypeid").join(ptypes, "posttypeid")
    return named.join(posts.select(F.col("id").alias("postid"), *POST_COLUMNS), "postid").select(
        "parentid", "creationdate", "postid", "title", "owneruserid", "body", "tags",
        "posthistorytypeid", "posttypeid", "posthistorytype", "posttype",
    )
