"""Analysis of logged JSON query plans: flattening the plan trees, sort-node sizes, spill threshold.

A plan document is ``[{"Plan": {...}, ...}]`` with child nodes nested under ``"Plans"`` to any
depth. Each node is parsed once with ``from_json`` into the attributes it needs and its raw
child documents; the tree is unrolled level by level in one plan (no action per level), for
as many levels as arrays are nested in the deepest document, however many branches it has.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import with_one_row
from strata.session import written

WORK_MEM_BYTES = 64 * 1024 * 1024
SORT_NODES = ("Sort", "Incremental Sort")

# Node attributes read from each plan node, with the output name and type of each.
NODE_FIELDS: tuple[tuple[str, str, T.DataType], ...] = (
    ("Node Type", "node_type", T.StringType()),
    ("Plan Rows", "plan_rows", T.LongType()),
    ("Plan Width", "plan_width", T.LongType()),
    ("Startup Cost", "startup_cost", T.DoubleType()),
    ("Total Cost", "total_cost", T.DoubleType()),
    ("Sort Method", "sort_method", T.StringType()),
    ("Sort Space Type", "sort_space_type", T.StringType()),
)
SORT_SPACE = ("Sort Space Used", "sort_space_kb", T.LongType())
_NODE_SCHEMA = T.StructType(
    [T.StructField(k, t) for k, _, t in (*NODE_FIELDS, SORT_SPACE)] + [T.StructField("Plans", T.ArrayType(T.StringType()))]
)
_DOC_SCHEMA = T.ArrayType(T.StringType())


def parsed_documents(df: DataFrame, json_col: str = "plan") -> DataFrame:
    """``df`` with ``_doc``: the document's top-level array elements as raw JSON, null if it does not parse."""
    return df.withColumn("_doc", F.when(_is_array(F.col(json_col)), F.from_json(F.col(json_col), _DOC_SCHEMA)))


def unparsed_rows(df: DataFrame, json_col: str = "plan") -> DataFrame:
    """One row: the number of log rows whose plan is not a JSON array."""
    return parsed_documents(df, json_col).agg(F.count_if(F.col("_doc").isNull()).alias("unparsed_rows"))


def _is_array(text: Column) -> Column:
    """Whether a text as a whole is one valid JSON array.

    The parser stops after the first value and would miss what follows it. The text is therefore
    parsed inside an array, where it has to be the only element, and inside an object, where the
    field after it has to be found.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _DOC_SCHEMA, strict)
    followed = F.from_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":1}')), "a string, b int", strict)
    good = (F.size(alone) == 1) & text.rlike(r"^[ \t\r\n]*\[") & (followed["b"] == 1)
    return F.coalesce(good, F.lit(False))


def rejects(df: DataFrame, json_col: str = "plan") -> DataFrame:
    """Log rows whose text as a whole is not one valid JSON array, unchanged."""
    return df.filter(~_is_array(F.col(json_col)))


def _nesting(text: Column) -> Column:
    """How deep arrays are nested in a JSON text."""
    brackets = F.split(F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"|[^\[\]"]++', ""), "")
    count = lambda n, b: n + F.when(b == "[", 1).when(b == "]", -1).otherwise(0)
    step = lambda s, b: F.struct(count(s["now"], b).alias("now"), F.greatest(s["most"], count(s["now"], b)).alias("most"))
    return F.aggregate(brackets, F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")), step)["most"]


def sort_space(executed: DataFrame, footprint: DataFrame) -> DataFrame:
    """The measured and the estimated sort size per batch level beside the sorts that ran.

    ``executed`` has the sort nodes with ``sort_space_kb``, ``footprint`` one row per level. Returns a
    row per level, sort method and space type; a level without executed sorts has one with 0 sorts.
    """
    estimates = executed.filter("plan_type = 'estimated'").groupBy("grouping").agg(F.max("estimated_bytes").alias("estimated_bytes"))
    ran = executed.filter("plan_type = 'actual'").groupBy("grouping", "sort_method", "sort_space_type").agg(
        F.count(F.lit(1)).alias("sorts"), (F.max("sort_space_kb") * 1024).alias("max_space_bytes")
    )
    return footprint.join(estimates, "grouping", "left").join(ran, "grouping", "left").select(
        "grouping", F.col("bytes").alias("footprint_bytes"), "estimated_bytes", "budget_bytes", "sort_method", "sort_space_type",
        F.coalesce("sorts", F.lit(0)).cast("bigint").alias("sorts"), "max_space_bytes",
    )


def flatten_json_tree(
    df: DataFrame, keep: Sequence[str], json_col: str = "plan", root_key: str = "Plan", children_key: str = "Plans",
    fields: Sequence[tuple[str, str, T.DataType]] = NODE_FIELDS,
) -> DataFrame:
    """One row per plan node: ``keep`` columns, level (0 for roots), and the node attributes ``fields``."""
    docs = parsed_documents(df, json_col).filter(F.col("_doc").isNotNull())
    # The outermost array holds the roots; every level below them is one more.
    depth = (docs.agg(F.max(_nesting(F.col(json_col)))).first()[0] or 1) - 1
    node_t = "struct<node:string,level:int,open:boolean>"
    roots = docs.select(
        *keep,
        F.explode(F.transform("_doc", lambda e: F.get_json_object(e, f"$.{root_key}"))).alias("node"),
    ).filter(F.col("node").isNotNull()).select(*keep, "node", F.lit(0).alias("level"), F.lit(True).alias("open"))
    rows = roots
    for _ in range(int(depth)):
        kids = F.from_json(F.col("node"), _NODE_SCHEMA)[children_key]
        as_children = F.transform(
            F.coalesce(kids, F.array().cast("array<string>")),
            lambda c: F.struct(c.alias("node"), (F.col("level") + 1).alias("level"), F.lit(True).alias("open")),
        )
        closed = F.array(F.struct(F.col("node"), F.col("level"), F.lit(False).alias("open")))
        step = F.when(F.col("open"), F.concat(closed, as_children)).otherwise(closed).cast(f"array<{node_t}>")
        rows = rows.select(*keep, F.explode(step).alias("n")).select(*keep, "n.node", "n.level", "n.open")
    parsed = rows.select(*keep, "level", F.from_json("node", _NODE_SCHEMA).alias("p"))
    return parsed.select(*keep, F.col("level").cast("int").alias("level"),
                         *[F.col("p")[k].alias(name) for k, name, _ in fields])


def sort_node_report(nodes: DataFrame, work_mem: int = WORK_MEM_BYTES) -> DataFrame:
    """Sort nodes with estimated bytes (rows x width) against the working-memory budget."""
    est = F.col("plan_rows") * F.col("plan_width")
    return nodes.filter(F.col("node_type").isin(*SORT_NODES)).select(
        "plan_type", "grouping", "creationdate", "level", "node_type", "plan_rows", "plan_width",
        est.cast("bigint").alias("estimated_bytes"),
        F.lit(work_mem).cast("bigint").alias("work_mem_bytes"),
        (est > work_mem).alias("exceeds_work_mem"),
        "sort_method", "sort_space_type",
    )


def spill_threshold_fit(sorts: DataFrame) -> DataFrame:
    """threshold_bytes, nodes, disk_nodes, errors: the estimate above which executed sorts spill.

    Training nodes are executed sorts with an estimate and a logged space type; a threshold T
    predicts a spill when the estimate exceeds T. The candidates are 0 and every estimate; the
    one with fewest errors wins, ties to the smallest. Errors at a candidate come from running
    totals over the distinct estimates (see ``global_cumulative_sums``).
    """
    train = sorts.filter(
        (F.col("plan_type") == "actual") & F.col("estimated_bytes").isNotNull() & F.col("sort_space_type").isNotNull()
    ).select(F.col("estimated_bytes").alias("t"), (F.col("sort_space_type") == "Disk").alias("disk"))
    hist = train.groupBy("t").agg(F.count_if("disk").alias("d"), F.count_if(~F.col("disk")).alias("o"))
    zero = hist.sparkSession.createDataFrame([(0, 0, 0)], "t bigint, d bigint, o bigint")
    cand = hist.unionByName(zero).groupBy("t").agg(F.sum("d").alias("d"), F.sum("o").alias("o"))
    cum = global_cumulative_sums(cand, "t", ["d", "o"])
    totals = hist.agg(F.coalesce(F.sum("d"), F.lit(0)).alias("td"), F.coalesce(F.sum("o"), F.lit(0)).alias("to"))
    errors = with_one_row(cum, totals).select(
        "t", "td", "to", (F.col("cum_d") + (F.col("to") - F.col("cum_o"))).alias("errors")
    )
    best = errors.agg(F.min(F.struct("errors", "t")).alias("b"), F.first("td").alias("td"), F.first("to").alias("to"))
    nodes = F.coalesce(F.col("td") + F.col("to"), F.lit(0)).cast("bigint")
    return best.select(
        F.when(nodes > 0, F.col("b.t")).cast("bigint").alias("threshold_bytes"),
        nodes.alias("nodes"),
        F.coalesce(F.col("td"), F.lit(0)).cast("bigint").alias("disk_nodes"),
        F.when(nodes > 0, F.col("b.errors")).otherwise(F.lit(0)).cast("bigint").alias("errors"),
    )


def global_cumulative_sums(df: DataFrame, order: str, cols: Sequence[str]) -> DataFrame:
    """``df`` with ``cum_<c>``: running totals in ``order`` (unique values), computed per range
    partition and offset by the totals of the partitions before it, never in one task. The ranges
    are stored once, as sampling them again could cut them differently."""
    ranged = written(df.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()), "summed-ranges")
    local_w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(local_w).alias(f"_l_{c}") for c in cols])
    per_part = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_p_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *[F.coalesce(F.sum(f"_p_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols])
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"cum_{c}") for c in cols]
    )
