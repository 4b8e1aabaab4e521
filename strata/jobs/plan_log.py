"""Jobs: the logged query plans flattened to nodes, their sort nodes, and the spill threshold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import batching
from strata.plans import plan_log
from strata.sources import read_table

LOG = logging.getLogger(__name__)
KEEP = ("grouping", "plan_type", "creationdate")


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return plan_log.flatten_json_tree(read_table(spark, root, "exec_plans"), KEEP)


def flatten_plan_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged plan node with its depth; warns of plans that do not parse, with their number."""
    plans = read_table(spark, root, "exec_plans")
    bad = plan_log.unparsed_rows(plans).first()["unparsed_rows"]
    if bad:
        LOG.warning("exec_plans rows whose plan does not parse: %d", bad)
    return plan_log.flatten_json_tree(plans, KEEP)


def sort_node_report(spark: SparkSession, root: str) -> DataFrame:
    """Every logged sort node with its estimated size against 64 MB of working memory."""
    return plan_log.sort_node_report(_nodes(spark, root))


def spill_threshold_fit(spark: SparkSession, root: str) -> DataFrame:
    """The estimated sort size above which executed sorts spill, fitted with fewest errors."""
    return plan_log.spill_threshold_fit(plan_log.sort_node_report(_nodes(spark, root)))


def plan_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Logged plans that do not parse, to be captured again."""
    return plan_log.rejects(read_table(spark, root, "exec_plans")).select("grouping", "plan_type", "creationdate", "plan")


def sort_footprint_actual(spark: SparkSession, root: str) -> DataFrame:
    """Measured and estimated sort size per batch level beside the methods and space of executed sorts."""
    fields = (*plan_log.NODE_FIELDS, plan_log.SORT_SPACE)
    nodes = plan_log.flatten_json_tree(read_table(spark, root, "exec_plans"), KEEP, fields=fields)
    sorts = nodes.filter(F.col("node_type").isin(*plan_log.SORT_NODES))
    sized = sorts.withColumn("estimated_bytes", F.col("plan_rows") * F.col("plan_width"))
    return plan_log.sort_space(sized, batching.sort_footprint(spark, root))


_NODES = """
src AS (SELECT grouping, plan_type, creationdate, plan FROM exec_plans
        WHERE json_valid(plan) AND json_type(plan::JSON) = 'ARRAY'),
roots AS (SELECT grouping, plan_type, creationdate, unnest(from_json(plan::JSON, '["JSON"]')) AS el FROM src),
nodes(grouping, plan_type, creationdate, level, node) AS (
  SELECT grouping, plan_type, creationdate, 0, el -> 'Plan' FROM roots WHERE (el -> 'Plan') IS NOT NULL
  UNION ALL
  SELECT grouping, plan_type, creationdate, level + 1, unnest(from_json(node -> 'Plans', '["JSON"]'))
  FROM nodes WHERE (node -> 'Plans') IS NOT NULL
),
flat AS (
  SELECT grouping, plan_type, creationdate, CAST(level AS INTEGER) AS level,
         node ->> 'Node Type' AS node_type, CAST(node ->> 'Plan Rows' AS BIGINT) AS plan_rows,
         CAST(node ->> 'Plan Width' AS BIGINT) AS plan_width, CAST(node ->> 'Startup Cost' AS DOUBLE) AS startup_cost,
         CAST(node ->> 'Total Cost' AS DOUBLE) AS total_cost, node ->> 'Sort Method' AS sort_method,
         node ->> 'Sort Space Type' AS sort_space_type
  FROM nodes
),
sorts AS (
  SELECT plan_type, grouping, creationdate, level, node_type, plan_rows, plan_width,
         plan_rows * plan_width AS estimated_bytes, 67108864::BIGINT AS work_mem_bytes,
         plan_rows * plan_width > 67108864 AS exceeds_work_mem, sort_method, sort_space_type
  FROM flat WHERE node_type IN ('Sort', 'Incremental Sort')
)
"""

FLATTEN_PLAN_TREE_SQL = f"WITH RECURSIVE {_NODES} SELECT * FROM flat"

SORT_NODE_REPORT_SQL = f"WITH RECURSIVE {_NODES} SELECT * FROM sorts"

SPILL_THRESHOLD_FIT_SQL = f"""WITH RECURSIVE {_NODES},
train AS (SELECT estimated_bytes AS e, sort_space_type = 'Disk' AS disk FROM sorts
          WHERE plan_type = 'actual' AND estimated_bytes IS NOT NULL AND sort_space_type IS NOT NULL),
cand AS (SELECT 0::BIGINT AS t UNION SELECT e FROM train),
scored AS (
  SELECT c.t, (SELECT count(*) FROM train WHERE disk AND e <= c.t) + (SELECT count(*) FROM train WHERE NOT disk AND e > c.t) AS errors
  FROM cand c
),
best AS (SELECT t, errors FROM scored ORDER BY errors, t LIMIT 1)
SELECT CASE WHEN (SELECT count(*) FROM train) > 0 THEN (SELECT t FROM best) END AS threshold_bytes,
       (SELECT count(*) FROM train) AS nodes,
       (SELECT count(*) FROM train WHERE disk) AS disk_nodes,
       CASE WHEN (SELECT count(*) FROM train) > 0 THEN (SELECT errors FROM best) ELSE 0 END AS errors
"""

PLAN_LOG_REJECTS_SQL = """
SELECT grouping, plan_type, creationdate, plan FROM exec_plans
WHERE NOT coalesce(json_valid(plan) AND json_type(CASE WHEN json_valid(plan) THEN plan END) = 'ARRAY', false)
"""

SORT_FOOTPRINT_ACTUAL_SQL = f"""WITH RECURSIVE {_NODES},
fp AS ({batching.SORT_FOOTPRINT_SQL}),
used AS (SELECT grouping, plan_type, node ->> 'Sort Method' AS sort_method, node ->> 'Sort Space Type' AS sort_space_type,
                CAST(node ->> 'Sort Space Used' AS BIGINT) * 1024 AS space
         FROM nodes WHERE plan_type = 'actual' AND node ->> 'Node Type' IN ('Sort', 'Incremental Sort')),
est AS (SELECT grouping, max(estimated_bytes) AS estimated_bytes FROM sorts WHERE plan_type = 'estimated' GROUP BY grouping)
SELECT fp.grouping, fp.bytes AS footprint_bytes, any_value(est.estimated_bytes) AS estimated_bytes, fp.budget_bytes,
       used.sort_method, used.sort_space_type, count(used.grouping) AS sorts, max(used.space) AS max_space_bytes
FROM fp LEFT JOIN est ON est.grouping = fp.grouping LEFT JOIN used ON used.grouping = fp.grouping
GROUP BY fp.grouping, fp.bytes, fp.budget_bytes, used.sort_method, used.sort_space_type
"""
