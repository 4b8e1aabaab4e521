"""Jobs: the dump tables consumed as streams (deduplicated votes, history layout, type counts, scores)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import five_year_eras
from strata.operators import day_scores, layouts
from strata.session import new_run_dir, written
from strata.sources import read_table, read_tables
from strata.sources.forum import stream_path
from strata.streaming import ingest, scores

ERAS = five_year_eras(2005, 4, 5, "to")
MAJOR_TYPES = (1, 2, 3, 5)


def votes_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Votes consumed as a stream into a table holding each vote id once."""
    schema = read_table(spark, root, "votes").schema
    run = new_run_dir(spark, "votes_stream")
    return ingest.dedup_stream(spark, stream_path(spark, root, "votes"), schema, f"{run}/votes",
                               f"{run}/quarantine", f"{run}/checkpoint")


def history_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Post history consumed as a stream into the era-by-type layout; rows per leaf, all twenty."""
    schema = read_table(spark, root, "posthistory").schema
    run = new_run_dir(spark, "history_stream")
    layout = ingest.ingest_range_list_stream(
        spark, stream_path(spark, root, "posthistory"), schema, "creationdate", ERAS, "posthistorytypeid",
        MAJOR_TYPES, f"{run}/layout", f"{run}/quarantine", f"{run}/checkpoint",
    )
    return layouts.leaf_counts(layout, layouts.range_list_leaves(spark, ERAS, MAJOR_TYPES), ["era", "grp"])


def history_type_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of post-history rows per major type over a stream."""
    schema = read_table(spark, root, "posthistory").schema
    run = new_run_dir(spark, "history_type_counts")
    return ingest.group_counts_stream(spark, stream_path(spark, root, "posthistory"), schema, "posthistorytypeid",
                                      MAJOR_TYPES, f"{run}/counts", f"{run}/checkpoint")


def _streamed_days(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, ("posts", "votes", "comments"))
    sources = {name: (stream_path(spark, root, name), df.schema) for name, df in tables.items()}
    run = new_run_dir(spark, "score_stream")
    return scores.score_stream(spark, sources, f"{run}/history", f"{run}/checkpoint")


def score_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keeps scores current while posts, votes and comments arrive; every member's total on the last day."""
    days = written(day_scores.up_to_date(_streamed_days(spark, root)), "current_scores")
    return days.filter(F.col("day") == days.agg(F.max("day")).scalar()).drop("events")


def score_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """The streamed score history by member and day, beside the totals of scoring all days at once."""
    tables = read_tables(spark, root, ("posts", "votes", "comments"))
    streamed = day_scores.up_to_date(_streamed_days(spark, root))
    at_once = day_scores.up_to_date(day_scores.score_days(day_scores.points(**tables)))
    return streamed.join(at_once.select("user_id", "day", F.col("tot").alias("window_tot")), ["user_id", "day"], "left")


VOTES_STREAM_DEDUP_SQL = "SELECT DISTINCT ON (id) * FROM votes WHERE id IS NOT NULL"

_LEAF_GRID = """
leaves AS (
  SELECT e.era, g.grp FROM (VALUES ('2005to2010'), ('2010to2015'), ('2015to2020'), ('2020to2025')) e(era),
                          (VALUES ('1'), ('2'), ('3'), ('5'), ('def')) g(grp)
)"""

HISTORY_STREAM_INGEST_SQL = f"""WITH {_LEAF_GRID},
once AS (SELECT DISTINCT ON (id) * FROM posthistory),
placed AS (
  SELECT CASE WHEN creationdate >= TIMESTAMP '2005-01-01' AND creationdate < TIMESTAMP '2010-01-01' THEN '2005to2010'
              WHEN creationdate >= TIMESTAMP '2010-01-01' AND creationdate < TIMESTAMP '2015-01-01' THEN '2010to2015'
              WHEN creationdate >= TIMESTAMP '2015-01-01' AND creationdate < TIMESTAMP '2020-01-01' THEN '2015to2020'
              WHEN creationdate >= TIMESTAMP '2020-01-01' AND creationdate < TIMESTAMP '2025-01-01' THEN '2020to2025' END AS era,
         CASE WHEN posthistorytypeid IN (1, 2, 3, 5) THEN CAST(posthistorytypeid AS VARCHAR) ELSE 'def' END AS grp
  FROM once
)
SELECT l.era, l.grp, count(p.era) AS rows FROM leaves l LEFT JOIN placed p ON p.era = l.era AND p.grp = l.grp
GROUP BY l.era, l.grp
"""

HISTORY_TYPE_COUNTS_STREAM_SQL = """
SELECT g.grp, count(h.posthistorytypeid) AS rows
FROM (VALUES ('1'), ('2'), ('3'), ('5'), ('def')) g(grp)
LEFT JOIN posthistory h
  ON g.grp = CASE WHEN h.posthistorytypeid IN (1, 2, 3, 5) THEN CAST(h.posthistorytypeid AS VARCHAR) ELSE 'def' END
 AND h.posthistorytypeid IS NOT NULL
GROUP BY g.grp
"""

# Scores by day from scratch: points per member and day, then one step per day with events.
_DAY_TOTALS = """
acc AS (SELECT DISTINCT acceptedanswerid AS aid FROM posts WHERE acceptedanswerid > 0),
ev AS (
  SELECT owneruserid AS user_id, CAST(creationdate AS DATE) AS day, 3 AS score FROM posts
  WHERE creationdate IS NOT NULL AND owneruserid > 0 AND id > 0 AND parentid = 0
  UNION ALL SELECT owneruserid, CAST(creationdate AS DATE), CASE WHEN id IN (SELECT aid FROM acc) THEN 10 ELSE 5 END
  FROM posts WHERE creationdate IS NOT NULL AND owneruserid > 0 AND id > 0 AND parentid > 0
  UNION ALL SELECT userid, CAST(creationdate AS DATE), 1 FROM votes WHERE creationdate IS NOT NULL AND userid > 0 AND postid > 0
  UNION ALL SELECT userid, CAST(creationdate AS DATE), 2 FROM comments WHERE creationdate IS NOT NULL AND userid > 0 AND postid > 0
),
per_day AS (
  SELECT user_id, day, count(*) AS events, sum(score) AS score, row_number() OVER (PARTITION BY user_id ORDER BY day) AS n
  FROM ev GROUP BY user_id, day
),
walk AS (
  SELECT user_id, day, events, n, CAST(score AS BIGINT) AS tot FROM per_day WHERE n = 1
  UNION ALL
  SELECT d.user_id, d.day, d.events, d.n,
         CAST(greatest(0, w.tot - 5 * ((date_diff('day', w.day, d.day) - 1) // 30)) + d.score AS BIGINT)
  FROM walk w JOIN per_day d ON d.user_id = w.user_id AND d.n = w.n + 1
),
last_day AS (SELECT max(day) AS day FROM ev)
"""

SCORE_STREAM_DAILY_SQL = f"""WITH RECURSIVE {_DAY_TOTALS}
SELECT user_id, day, events, tot, 0 AS tot_idle_score, tot AS window_tot FROM walk
UNION ALL
SELECT w.user_id, l.day, 0, greatest(0, w.tot - 5 * (date_diff('day', w.day, l.day) // 30)),
  -(date_diff('day', w.day, l.day) % 30), greatest(0, w.tot - 5 * (date_diff('day', w.day, l.day) // 30))
FROM (SELECT * FROM walk QUALIFY n = max(n) OVER (PARTITION BY user_id)) w, last_day l WHERE w.day < l.day
"""
