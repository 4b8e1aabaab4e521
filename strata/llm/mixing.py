"""Mixing document sources to target weights by weighted fair queueing.

Every source's documents are put in a fixed random order and queue up in it, from the start
again after the last one. A copy's virtual finish time is the number of words its source has
queued so far, divided by the source's weight. Taking copies in the order of their finish times
serves the sources in proportion to their weights at every moment; a source whose allowed
copies are used up leaves its share to the others. The mix ends when its budget is used up.

Finish times are settled, sorted and cut on narrow rows without texts. As they grow with the
random order, the copies of a source that fall into one range of the sorted mix are one run of
that order. A short table of these runs tells each text where it goes, so it is sent there once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import written

#: Least number of documents whose running total one task computes together, on average.
SLICE_ROWS = 4096
#: Most slices of all sources together, besides one for each source.
MOST_SLICES = 16_384
#: Words that a range of the sorted mix holds at most, on average.
RANGE_WORDS = 2**24


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> Column:
    """Weights 1 to ``cycle``, repeating over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    return (F.pmod(F.row_number().over(order) - 1, F.lit(cycle)) + 1).cast("double")


def source_targets(totals: DataFrame, budget: int, max_copies: int) -> DataFrame:
    """Adds ``target``: the budget shared by ``weight``, at most ``max_copies`` times the source's words.

    What a full source can't take is shared among the rest by weight, until none is above its
    limit. The table has one row per source (``source``, ``words``, ``weight``).
    """
    limit = F.col("words") * F.lit(max_copies)
    before = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full = F.coalesce(F.sum(limit).over(before), F.lit(0))
    rest = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    share = totals.withColumn("share", (F.lit(budget) - full) / rest)
    level = F.max(F.when(F.col("share") * F.col("weight") <= limit, F.col("share"))).over(Window.partitionBy())
    target = F.when(level.isNull(), limit.cast("double")).otherwise(F.least(limit.cast("double"), level * F.col("weight")))
    return share.withColumn("target", target).drop("share")


class Schedule(NamedTuple):
    """What a mix takes: per document, per source, and by runs of each source's random order."""

    sizes: DataFrame
    sources: DataFrame
    runs: DataFrame


def _order(seed: int, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def _slice(order: str, slices: str) -> Column:
    """Number of a document's slice: its source's order cut into runs of about equal length."""
    return F.floor((F.col(order) / F.lit(2.0**64) + 0.5) * F.col(slices))


def schedule(
    docs: DataFrame,
    size: Column,
    budget: int | None = None,
    weights: DataFrame | None = None,
    max_copies: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> Schedule:
    """Sorts the copies of all documents by finish time, without their texts, and cuts them at the budget.

    ``size`` counts a document's words; the budget defaults to the words of all documents.
    ``weights`` has one row per source (``source``, ``weight``) and defaults to
    :func:`cyclic_weights`; sources without a positive weight take no part.

    The order within a source comes from a hash of id and text, so reruns agree and rows that
    are equal in both are served together. Copies that finish at the same time follow that hash.
    A null source is a source; documents without words cost nothing and are taken with their
    neighbours. An empty table gives an empty schedule.
    """
    spark = docs.sparkSession
    sizes = written(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), _order(seed, id_col, text_col).alias("order"),
        ),
        "mix-sizes",
    )
    count, words = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    budget = words if budget is None else budget
    totals = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
    if weights is None:
        totals = totals.withColumn("weight", cyclic_weights(totals))
    else:
        same = totals["source"].eqNullSafe(weights["source"])
        totals = totals.join(weights, same).select(totals["*"], weights["weight"].cast("double")).filter("weight > 0")
    slices = F.ceil(F.col("rows") / max(SLICE_ROWS, count / MOST_SLICES))
    sources = written(source_targets(totals, budget, max_copies).withColumn("slices", slices), "mix-sources", totals.count())

    facts = sources.select(F.col("source").alias("of"), "words", "weight", "slices")
    placed = sizes.join(facts, F.col("source").eqNullSafe(F.col("of"))).withColumn("slice", _slice("order", "slices"))
    before = Window.partitionBy("in").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = written(
        placed.groupBy(F.col("source").alias("in"), F.col("slice").alias("at"))
        .agg(F.sum("size").alias("held"))
        .select("in", "at", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier")),
        "mix-slices",
        count // SLICE_ROWS,
    )
    here = Window.partitionBy("source", "slice").orderBy("order")
    queued = placed.join(earlier, F.col("source").eqNullSafe(F.col("in")) & (F.col("slice") == F.col("at"))).withColumn(
        "queued", F.col("earlier") + F.sum("size").over(here)
    )
    copies = queued.select(
        "source", "slice", "order", "size", "queued", "words", "weight", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))).alias("copy")
    ).withColumn("finish", (F.col("copy") * F.col("words") + F.col("queued")) / F.col("weight"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), budget // RANGE_WORDS)
    ranged = written(
        copies.drop("words", "weight").repartitionByRange(ranges, "finish", "order").withColumn("range", F.spark_partition_id()), "mix-copies"
    )

    held = ranged.groupBy(F.col("range").alias("nr")).agg(F.sum("size").alias("held"))
    start = F.coalesce(F.sum("held").over(Window.orderBy("nr").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = written(held.select("nr", start.alias("start")), "mix-ranges", ranges)
    # Ranges that begin beyond the budget are left out before anything is sorted.
    within = ranged.join(starts.filter(F.col("start") <= budget), F.col("range") == F.col("nr"))
    total = F.col("start") + F.sum("size").over(Window.partitionBy("range").orderBy("finish", "order"))
    run = F.struct(
        "copy", "range", F.min("order").alias("first"), F.max("order").alias("last"), (F.max("queued") - F.sum("size")).alias("earlier")
    )
    runs = (
        within.withColumn("total", total)
        .filter(F.col("total") <= budget)
        .groupBy("source", "slice", "copy", "range")
        .agg(run.alias("run"))
        .groupBy("source", "slice")
        .agg(F.collect_list("run").alias("runs"))
    )
    return Schedule(sizes, sources, written(runs, "mix-runs", count // SLICE_ROWS))


def mix(docs: DataFrame, size: Column, planned: Schedule | None = None, **options) -> DataFrame:
    """The mixed stream: a row of ``docs`` for every copy taken, sorted by finish time.

    Options and edge cases are those of :func:`schedule`, whose result can be given as
    ``planned`` if it was made with the same options. Columns of ``docs`` can have any names.
    """
    planned = planned or schedule(docs, size, **options)
    named = {k: options.get(k, v) for k, v in {"id_col": "doc_id", "text_col": "text", "seed": 17}.items()}
    source_col = options.get("source_col", "source")
    # The given columns travel as one, so that none can clash with those added here.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), _order(**named).alias("order"), size.alias("size"))
    facts = planned.sources.select(F.col("source").alias("of"), "words", "weight", "slices")
    runs = planned.runs.select(F.col("source").alias("in"), F.col("slice").alias("at"), "runs")
    mine = F.filter("runs", lambda r: (r["first"] <= F.col("order")) & (F.col("order") <= r["last"]))
    sent = (
        rows.join(facts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("slice", _slice("order", "slices"))
        .join(runs, F.col("source").eqNullSafe(F.col("in")) & (F.col("slice") == F.col("at")))
        .select("doc", "source", "slice", "order", "size", "words", "weight", F.explode(mine).alias("run"))
        .select("*", "run.range", "run.copy", "run.earlier")
        .drop("run")
        .repartitionByRange("range")
    )
    queued = F.col("earlier") + F.coalesce(F.sum("size").over(Window.partitionBy("range", "source", "slice", "copy").orderBy("order")), F.lit(0))
    finish = (F.col("copy") * F.col("words") + queued) / F.col("weight")
    return sent.withColumn("finish", finish).sortWithinPartitions("range", "finish", "order").select("doc.*")


def mixed_shares(docs: DataFrame, size: Column, **options) -> DataFrame:
    """Builds the mix and counts in it how often it takes each document.

    Returns a row for each document whose source takes part: ``id``, ``size``, its source's
    ``words`` and ``target``, and ``copies``. Options and edge cases are those of :func:`schedule`.
    """
    planned = schedule(docs, size, **options)
    named = {k: options.get(k, v) for k, v in {"id_col": "doc_id", "text_col": "text", "seed": 17}.items()}
    stream = written(mix(docs, size, planned, **options), "mix")
    served = stream.select(
        F.col(named["id_col"]).alias("id"), F.col(options.get("source_col", "source")).alias("source"), _order(**named).alias("order"), F.lit(1).alias("taken")
    )
    # Equal rows are served together, so each has an equal part of the copies.
    counts = (
        served.unionByName(planned.sizes.select("id", "source", "order", F.lit(0).alias("taken")))
        .groupBy(F.col("id").alias("i"), F.col("source").alias("s"), F.col("order").alias("o"))
        .agg((F.sum("taken") / F.sum(1 - F.col("taken"))).cast("int").alias("copies"))
    )
    same = F.col("id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("order") == F.col("o"))
    facts = planned.sources.select(F.col("source").alias("of"), "words", "target")
    return (
        planned.sizes.join(facts, F.col("source").eqNullSafe(F.col("of")))
        .join(counts, same)
        .select("id", "size", "words", "target", "copies")
    )
