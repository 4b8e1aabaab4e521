"""Member scores by day: one row per member and day with events, from which idle days follow.

An idle day earns nothing, so a history needs no rows for it. After a day with events, every full
stretch of ``idle_days`` idle days costs ``penalty`` points, down to zero; so the total on any day
follows from the last day with events. Rules and points are those of ``strata.operators.scoring``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.scoring import ScoreRules


def points(posts: DataFrame, votes: DataFrame, comments: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """user_id, day, events, score: a row per event, of tables or of streams alike.

    An answer earns the points of one that isn't accepted. Once any post names it as accepted,
    another row without an event of its own adds the difference on the answer's day, so it does not
    matter which of the two arrives first.
    """
    def earned(df: DataFrame, member: str, post: str, score: int, events: int = 1) -> DataFrame:
        valid = (F.col(member) > 0) & (F.col(post) > 0) & F.col("creationdate").isNotNull()
        return df.filter(valid).select(
            F.col(member).cast("bigint").alias("user_id"), F.to_date("creationdate").alias("day"),
            F.lit(events).cast("bigint").alias("events"), F.lit(score).cast("bigint").alias("score"),
        )

    answers = posts.filter(F.col("parentid") > 0)
    named = posts.filter(F.col("acceptedanswerid") > 0).select(F.col("acceptedanswerid").alias("_accepted")).dropDuplicates()
    accepted = answers.join(named, F.col("id") == F.col("_accepted"))
    return reduce(DataFrame.unionByName, (
        earned(posts.filter(F.col("parentid") == 0), "owneruserid", "id", rules.asked),
        earned(answers, "owneruserid", "id", rules.not_accepted_answer),
        earned(accepted, "owneruserid", "id", rules.accepted_answer - rules.not_accepted_answer, events=0),
        earned(votes, "userid", "postid", rules.voted),
        earned(comments, "userid", "postid", rules.commented),
    ))


def _lost(idle: Column, rules: ScoreRules) -> Column:
    return F.floor(idle / rules.idle_days) * rules.penalty


def score_days(points: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """user_id, day, events, tot: every member's days with events, and the total after each.

    Events are summed by day first, so a member has at most one row per day of the calendar,
    however active. Without the floor a total is a running sum; the floor adds what the sum's
    lowest point so far lies below zero.
    """
    days = points.groupBy("user_id", "day").agg(F.sum("events").alias("events"), F.sum("score").alias("_score"))
    in_order = Window.partitionBy("user_id").orderBy("day")
    idle = F.datediff("day", F.lag("day").over(in_order)) - 1
    change = days.withColumn("_lost", F.coalesce(_lost(idle, rules), F.lit(0)))
    summed = change.withColumn("_sum", F.sum(F.col("_score") - F.col("_lost")).over(in_order))
    lowest = F.min(F.col("_sum") - F.col("_score")).over(in_order)
    return summed.select("user_id", "day", "events", (F.col("_sum") - F.least(F.lit(0), lowest)).cast("bigint").alias("tot"))


def totals_on(days: DataFrame, wanted: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """user_id, day, tot, tot_idle_score of the ``wanted`` members and days, idle ones included.

    ``tot_idle_score`` is minus the number of idle days since the last event or penalty. Both are
    null before a member's first day and after the last day on which anybody was active.
    """
    end = days.agg(F.max("day")).scalar()
    asked = wanted.select("user_id", "day").distinct().withColumn("_asked", F.lit(True))
    known = days.select("user_id", "day", "tot", F.lit(False).alias("_asked"))
    so_far = Window.partitionBy("user_id").orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(~F.col("_asked"), F.struct("day", "tot")), ignorenulls=True).over(so_far)
    found = known.unionByName(asked, allowMissingColumns=True).withColumn("_last", last).filter("_asked")
    idle = F.when(F.col("day") <= end, F.datediff("day", "_last.day"))
    return found.select(
        "user_id", "day", F.greatest(F.lit(0), F.col("_last.tot") - _lost(idle, rules)).cast("bigint").alias("tot"),
        (-(idle % rules.idle_days)).cast("int").alias("tot_idle_score"),
    ).withColumn("tot", F.when(F.col("tot_idle_score").isNotNull(), F.col("tot")))


def up_to_date(days: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """The days with events, and for every member the calendar's last day: user_id, day, events, tot, tot_idle_score."""
    end = days.agg(F.max("day")).scalar()
    latest = totals_on(days, days.select("user_id", end.alias("day")), rules)
    idle = latest.join(days, ["user_id", "day"], "left_anti").withColumn("events", F.lit(0).cast("bigint"))
    return days.select("user_id", "day", "events", "tot", F.lit(0).alias("tot_idle_score")).unionByName(idle)


def late_changes(before: DataFrame, after: DataFrame, late: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """user_id, day, late_events, tot_before, tot_after of the days that the ``late`` points fall on."""
    changed = late.groupBy("user_id", "day").agg(F.sum("events").alias("late_events"))
    was, now = (
        totals_on(days, changed, rules).select("user_id", "day", F.col("tot").alias(name))
        for days, name in ((before, "tot_before"), (after, "tot_after"))
    )
    return changed.join(was, ["user_id", "day"]).join(now, ["user_id", "day"])


def activity_spells(points: DataFrame, idle_days: int = 30) -> DataFrame:
    """Members' active spells, parted by at least ``idle_days`` days without events.

    Returns user_id, spell (1, 2, ...), first_day, last_day, active_days, events, points, idle_days
    (until the next spell or, after the last one, up to the last day on which anybody was active)
    and returned: whether another spell follows. Events are summed by day first, so a member has at
    most one row per day of the calendar.
    """
    days = points.groupBy("user_id", "day").agg(F.sum("events").alias("events"), F.sum("score").alias("points"))
    in_order = Window.partitionBy("user_id").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > idle_days, F.lit(True))
    spells = days.withColumn("_starts", starts.cast("bigint")).withColumn("spell", F.sum("_starts").over(in_order))
    found = spells.groupBy("user_id", "spell").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("active_days"),
        F.sum("events").alias("events"), F.sum("points").alias("points"),
    )
    following = F.lead("first_day").over(Window.partitionBy("user_id").orderBy("spell"))
    end = days.agg(F.max("day")).scalar()
    idle = F.coalesce(F.datediff(following, "last_day") - 1, F.datediff(end, "last_day"))
    return found.select("*", idle.cast("bigint").alias("idle_days"), following.isNotNull().alias("returned"))
