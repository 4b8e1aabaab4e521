"""Numbering and running totals over many sampled range partitions."""

import pytest
from pyspark.sql import functions as F

from strata.functions.sequences import global_row_number, last_known
from strata.operators.revisions import closure_periods
from strata.operators.scoring import idle_stretches, running_score
from strata.operators.segments import cohort_counts


@pytest.fixture
def many_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.exchange.reuse": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_numbers_run_from_one_to_n(many_partitions):
    n = 1_000_000
    df = many_partitions.range(n).select(F.xxhash64("id").alias("key"))
    numbered = global_row_number(df, ["key"])
    first, last, count = numbered.agg(F.min("rn"), F.max("rn"), F.count_distinct("rn")).first()
    assert (first, last, count) == (1, n, n)
    assert numbered.stat.corr("key", "rn") > 0.999


def test_totals_of_a_hot_member_over_many_slices(many_partitions):
    n = 1_200_000
    member = F.when(F.col("id") % 3 == 0, 7).otherwise(F.pmod(F.xxhash64("id"), F.lit(50)) + 10)
    seconds = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(86_400 * 300))
    events = many_partitions.range(n).select(
        member.cast("bigint").alias("user_id"),
        F.timestamp_seconds(1_600_000_000 + seconds).cast("timestamp_ntz").alias("creationdate"),
        F.col("id").alias("postid"), F.lit("comment").alias("action"), F.lit(1).alias("score"),
    )
    idle = idle_stretches(events, None).limit(0)
    scored = running_score(events, idle, None).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("tot").alias("tot"), F.max("rwn").alias("rwn"), F.count_distinct("rwn").alias("numbers")
    )
    expected = {r["user_id"]: r["count"] for r in events.groupBy("user_id").count().collect()}
    assert {r["user_id"]: (r["n"], r["tot"], r["rwn"], r["numbers"]) for r in scored.collect()} == {
        u: (c, c, c, c) for u, c in expected.items()
    }


def test_votes_of_a_hot_answer_are_counted_by_many_tasks(spark):
    posts = spark.sql(
        "SELECT 1L id, 1S posttypeid, 2L acceptedanswerid, timestamp_ntz'2024-01-01' creationdate"
    )
    votes = spark.range(200_000).select("id", F.lit(2).cast("bigint").alias("postid"))
    counted = cohort_counts(posts, votes, votes.limit(5))
    assert [tuple(r) for r in counted.collect()] == [(2, 200_000, 5)]
    assert "REPARTITION_BY_COL" in counted._jdf.queryExecution().executedPlan().toString()


def test_last_known_values_cross_ranges(many_partitions):
    many_partitions.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        n = 60_000
        key = F.when(F.col("id") < n // 2, 7).otherwise(F.col("id") % 400 + 8)
        mark = F.when(F.col("id") % 9_973 == 5, F.col("id"))
        df = many_partitions.range(n).select(key.cast("bigint").alias("key"), F.col("id").alias("at"), mark.alias("mark"))
        rows = sorted(map(tuple, df.collect()))
        for before in (False, True):
            want, last = [], {}
            for k, at, value in rows:
                known = last.get(k)
                last[k] = known if value is None else value
                want.append((k, at, known if before else last[k]))
            found = last_known(df, "key", ["at"], ["mark"], before)
            assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == want
    finally:
        many_partitions.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_closings_of_a_post_with_most_of_the_history(many_partitions):
    # Made-up history: close, close again, edit by one of three members, reopen, edit; over and over.
    n = 100_000
    step = F.col("id") % 5
    history = many_partitions.range(n).select(
        "id", F.element_at(F.array(*map(F.lit, (10, 10, 5, 11, 5))), (step + 1).cast("int")).alias("posthistorytypeid"),
        F.lit(1).cast("bigint").alias("postid"), F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id")).cast("timestamp_ntz").alias("creationdate"),
        (F.col("id") % 3).alias("userid"), F.col("id").cast("string").alias("comment"),
    )
    found = closure_periods(history)
    wrong = found.filter(
        (F.col("reason") != (5 * (F.col("period") - 1)).cast("string")) | (F.col("edits") != 1) | (F.col("editors") != 1)
        | (F.col("reopened_at") - F.col("closed_at") != F.expr("INTERVAL 3 SECONDS")) | F.col("reopened_at").isNull()
    )
    assert (found.count(), wrong.count()) == (n // 5, 0)
