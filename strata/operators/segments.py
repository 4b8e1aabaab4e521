"""Engagement segments of accepted answers and their overlap matrices.

Plan shape: each fact table is first reduced to the cohort's answers and aggregated to one
count per answer (partial aggregation per task, then a shuffle of small partial counts);
the cohort is left-joined to those counts so zeros stay. Percentile cuts come from a value
histogram, so their cost grows with the number of distinct counts, not with the cohort.
Segment membership is a function of the two tier labels, so the matrices are computed from
at most one row per membership pattern.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import with_one_row


@dataclass(frozen=True)
class Tiering:
    """Three tiers on one metric, cut at two fractions: [p0, lo), [lo, hi), [hi, p100]."""

    metric: str
    column: str
    label_column: str
    lo: Fraction
    hi: Fraction
    labels: tuple[str, str, str]

    @property
    def fractions(self) -> list[Fraction]:
        return [Fraction(0), self.lo, self.hi, Fraction(1)]


def _pct_name(p: Fraction) -> str:
    return f"p{int(p * 100)}"


# The forum's two tierings: vote tiers cut at the 60th and 90th percentile,
# engagement (comment) tiers at the 80th and 93rd.
VOTE_TIERS = Tiering(
    "votes", "votes_cnt", "votes_sub_seg", Fraction(60, 100), Fraction(90, 100),
    ("low_vote_tier", "middle_vote_tier", "high_vote_tier"),
)
COMMENT_TIERS = Tiering(
    "comments", "comments_cnt", "comments_sub_seg", Fraction(80, 100), Fraction(93, 100),
    ("low_engagement", "moderate_engagement", "high_engagement"),
)
TIERINGS = (VOTE_TIERS, COMMENT_TIERS)


@dataclass(frozen=True)
class Segment:
    """A named conjunction of tier labels; None means any tier on that metric."""

    name: str
    comments: str | None
    votes: str | None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.comments is not None:
            cond = cond & (F.col("comments_sub_seg") == self.comments)
        if self.votes is not None:
            cond = cond & (F.col("votes_sub_seg") == self.votes)
        return cond


# The twelve named segments: six on one metric, six combining both.
SEGMENTS: tuple[Segment, ...] = (
    Segment("seg1", "high_engagement", None),
    Segment("seg2", "low_engagement", None),
    Segment("seg3", "moderate_engagement", None),
    Segment("seg4", None, "high_vote_tier"),
    Segment("seg5", None, "low_vote_tier"),
    Segment("seg6", None, "middle_vote_tier"),
    Segment("seg7", "high_engagement", "high_vote_tier"),
    Segment("seg8", "low_engagement", "high_vote_tier"),
    Segment("seg9", "moderate_engagement", "middle_vote_tier"),
    Segment("seg10", "low_engagement", "middle_vote_tier"),
    Segment("seg11", "low_engagement", "low_vote_tier"),
    Segment("seg12", "high_engagement", "low_vote_tier"),
)


def accepted_answer_cohort(posts: DataFrame, as_of: Column | None = None, lookback_years: int = 1) -> DataFrame:
    """Distinct accepted answers of questions asked in [as_of - lookback, as_of], both ends included.

    ``as_of`` defaults to the latest post creation date, evaluated once as a scalar subquery.
    """
    if as_of is None:
        as_of = posts.agg(F.max("creationdate")).scalar()
    start = as_of - F.expr(f"INTERVAL {int(lookback_years)} YEAR")
    return (
        posts.filter(
            (F.col("posttypeid") == 1)
            & (F.col("acceptedanswerid") > 0)
            & (F.col("creationdate") >= start)
            & (F.col("creationdate") <= as_of)
        )
        .select(F.col("acceptedanswerid").alias("answerid"))
        .distinct()
    )


def cohort_counts(posts: DataFrame, votes: DataFrame, comments: DataFrame, as_of: Column | None = None) -> DataFrame:
    """answerid, votes_cnt, comments_cnt: distinct vote and comment ids per cohort answer, 0 when none."""
    cohort = accepted_answer_cohort(posts, as_of)

    def per_answer(facts: DataFrame, name: str) -> DataFrame:
        # Reduce the fact table to cohort answers before aggregating (semi join; AQE broadcasts
        # the cohort when its measured size is small), then count distinct ids per answer.
        return (
            facts.select("id", "postid")
            .join(cohort.withColumnRenamed("answerid", "postid"), "postid", "left_semi")
            .repartition("postid", "id")  # else the join's partitioning keeps a hot answer in one task
            .groupBy("postid")
            .agg(F.count_distinct("id").alias(name))
            .withColumnRenamed("postid", "answerid")
        )

    return (
        cohort.join(per_answer(votes, "votes_cnt"), "answerid", "left")
        .join(per_answer(comments, "comments_cnt"), "answerid", "left")
        .select(
            "answerid",
            F.coalesce("votes_cnt", F.lit(0)).cast("bigint").alias("votes_cnt"),
            F.coalesce("comments_cnt", F.lit(0)).cast("bigint").alias("comments_cnt"),
        )
    )


def _rank(p: Fraction, n: Column) -> Column:
    """ceil(p * n) in exact integer arithmetic, and at least 1."""
    num, den = p.numerator, p.denominator
    return F.greatest(F.lit(1), ((n * num + (den - 1)) / den).cast("bigint"))


def percentile_cuts(counts: DataFrame, tierings: Sequence[Tiering] = TIERINGS) -> DataFrame:
    """Exact discrete percentiles: for fraction p over n rows, the value at rank ceil(p*n).

    Returns one row with a column ``<metric>_p<k>`` per metric and fraction (null on empty input).
    Computed from a histogram of distinct values, so the only window runs over distinct counts.
    """
    long = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(t.metric).alias("metric"), F.col(t.column).alias("v")) for t in tierings])
        ).alias("mv")
    ).select("mv.metric", "mv.v")
    hist = long.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("c"))
    by_metric = Window.partitionBy("metric")
    cum = hist.select(
        "metric",
        "v",
        F.sum("c").over(by_metric.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(by_metric).alias("n"),
    )
    aggs = []
    for t in tierings:
        for p in t.fractions:
            hit = (F.col("metric") == t.metric) & (F.col("cum") >= _rank(p, F.col("n")))
            aggs.append(F.min(F.when(hit, F.col("v"))).cast("bigint").alias(f"{t.metric}_{_pct_name(p)}"))
    return cum.agg(*aggs)


def percentile_cut_rows(cuts: DataFrame, tierings: Sequence[Tiering] = TIERINGS) -> DataFrame:
    """The one-row cuts as rows of (metric, cut, value)."""
    items = []
    for t in tierings:
        for p in t.fractions:
            name = _pct_name(p)
            items.append(
                F.struct(F.lit(t.metric).alias("metric"), F.lit(name).alias("cut"),
                         F.col(f"{t.metric}_{name}").alias("value"))
            )
    return cuts.select(F.inline(F.array(*items)))


def tier_labels(counts: DataFrame, cuts: DataFrame | None = None, tierings: Sequence[Tiering] = TIERINGS) -> DataFrame:
    """Adds one tier label column per metric: low below the lower cut, middle below the upper, else high.

    The cuts are one row, inlined into every row as a scalar subquery.
    """
    if cuts is None:
        cuts = percentile_cuts(counts, tierings)
    joined = with_one_row(counts, cuts)
    labels = []
    for t in tierings:
        v = F.col(t.column)
        lo = F.col(f"{t.metric}_{_pct_name(t.lo)}")
        hi = F.col(f"{t.metric}_{_pct_name(t.hi)}")
        labels.append(
            F.when(v < lo, t.labels[0]).when(v < hi, t.labels[1]).otherwise(t.labels[2]).alias(t.label_column)
        )
    return joined.select(*counts.columns, *labels)


def answer_tiers(posts: DataFrame, votes: DataFrame, comments: DataFrame) -> DataFrame:
    """answerid, votes_cnt, comments_cnt, votes_sub_seg, comments_sub_seg for last year's cohort."""
    counts = cohort_counts(posts, votes, comments)
    return tier_labels(counts).select(
        "answerid", "votes_cnt", "comments_cnt", "votes_sub_seg", "comments_sub_seg"
    )


def segment_totals(tiers: DataFrame, segments: Sequence[Segment] = SEGMENTS, id_col: str = "answerid") -> DataFrame:
    """segment, answers: ids in each segment, in declared order, from one aggregation.

    ``id_col`` is the key of ``tiers`` (one row per answer, as ``answer_tiers`` builds it),
    so counting matching rows counts distinct ids without a per-segment distinct.
    """
    aggs = [
        F.count_if(s.predicate() & F.col(id_col).isNotNull()).alias(f"_n{i}") for i, s in enumerate(segments)
    ]
    one = tiers.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(s.name).alias("segment"), F.col(f"_n{i}").alias("answers")) for i, s in enumerate(segments)]
    )
    return one.select(F.inline(rows))


def segment_pairs(tiers: DataFrame, segments: Sequence[Segment] = SEGMENTS, id_col: str = "answerid") -> DataFrame:
    """a, b, n_and, n_or, n_minus for every ordered pair of segments (A = B included).

    Rows are first grouped by their membership pattern (distinct ids per pattern), so the
    pair expansion runs over at most one row per pattern instead of one per answer.
    Membership keeps SQL's three-valued logic: a null predicate counts in no cell.
    """
    members = F.array(*[s.predicate() for s in segments])
    patterns = tiers.groupBy(members.alias("m")).agg(F.count_distinct(id_col).alias("n"))
    names = F.array(*[F.lit(s.name) for s in segments])
    a = patterns.select(
        "m", "n", F.posexplode("m").alias("ai", "a_in")
    )
    ab = a.select("n", "ai", "a_in", F.posexplode("m").alias("bi", "b_in"))

    def cnt(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    pairs = ab.groupBy("ai", "bi").agg(
        cnt(F.col("a_in") & F.col("b_in")).alias("n_and"),
        cnt(F.col("a_in") | F.col("b_in")).alias("n_or"),
        cnt(F.col("a_in") & ~F.col("b_in")).alias("n_minus"),
    )
    # Every pair is present even on empty input: start from the full grid of segment indexes.
    idx = F.sequence(F.lit(0), F.lit(len(segments) - 1))
    grid = (
        tiers.sparkSession.range(1)
        .select(F.explode(idx).alias("ai"))
        .select("ai", F.explode(idx).alias("bi"))
    )
    return grid.join(pairs, ["ai", "bi"], "left").select(
        names[F.col("ai")].alias("a"),
        names[F.col("bi")].alias("b"),
        F.coalesce("n_and", F.lit(0)).cast("bigint").alias("n_and"),
        F.coalesce("n_or", F.lit(0)).cast("bigint").alias("n_or"),
        F.coalesce("n_minus", F.lit(0)).cast("bigint").alias("n_minus"),
        "ai",
        "bi",
    )


def segment_matrices_long(pairs: DataFrame) -> DataFrame:
    """op, row_segment, col_segment, n: the three matrices in long form."""
    return pairs.select(
        F.col("a").alias("row_segment"),
        F.col("b").alias("col_segment"),
        F.inline(
            F.array(
                F.struct(F.lit("intersect").alias("op"), F.col("n_and").alias("n")),
                F.struct(F.lit("union").alias("op"), F.col("n_or").alias("n")),
                F.struct(F.lit("minus").alias("op"), F.col("n_minus").alias("n")),
            )
        ),
    ).select("op", "row_segment", "col_segment", "n")


def matrix(pairs: DataFrame, value: str, segments: Sequence[Segment] = SEGMENTS) -> DataFrame:
    """Display form: one row per row segment, one column per column segment, in declared order."""
    names = [s.name for s in segments]
    order = F.array(*[F.lit(n) for n in names])
    wide = pairs.groupBy(F.col("a").alias("segment")).pivot("b", names).agg(F.first(value))
    return wide.select(
        "segment", *[F.col(n).cast("bigint").alias(n) for n in names]
    ).orderBy(F.array_position(order, F.col("segment")))


def matrix_intersect(pairs: DataFrame) -> DataFrame:
    return matrix(pairs, "n_and")


def matrix_union(pairs: DataFrame) -> DataFrame:
    return matrix(pairs, "n_or")


def matrix_minus(pairs: DataFrame) -> DataFrame:
    return matrix(pairs, "n_minus")


def matrix_checks(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Checks the set identities of each ordered pair and classes the pair.

    relation: disjoint, equal, contained (A inside B), contains (B inside A) or overlapping.
    """
    size_a = totals.select(F.col("segment").alias("a"), F.col("answers").alias("size_a"))
    size_b = totals.select(F.col("segment").alias("b"), F.col("answers").alias("size_b"))
    transpose = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_and").alias("n_and_t"))
    j = pairs.join(size_a, "a").join(size_b, "b").join(transpose, ["a", "b"])
    holds = (
        (F.col("n_or") == F.col("size_a") + F.col("size_b") - F.col("n_and"))
        & (F.col("n_minus") == F.col("size_a") - F.col("n_and"))
        & (F.col("n_and") == F.col("n_and_t"))
    )
    relation = (
        F.when(F.col("n_and") == 0, "disjoint")
        .when((F.col("n_and") == F.col("size_a")) & (F.col("n_and") == F.col("size_b")), "equal")
        .when(F.col("n_and") == F.col("size_a"), "contained")
        .when(F.col("n_and") == F.col("size_b"), "contains")
        .otherwise("overlapping")
    )
    return j.select(
        "a", "b", "n_and", "n_or", "n_minus",
        F.coalesce(holds, F.lit(False)).alias("identities_hold"),
        relation.alias("relation"),
    )
