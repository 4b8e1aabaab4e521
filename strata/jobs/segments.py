"""Jobs: engagement tiers of last year's accepted answers, segment sizes and overlap matrices.

Each job reads the dump folder ``root`` and returns a DataFrame. The ``*_SQL`` constants
state the same results as DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import segments as seg
from strata.sources import read_table


def _tiers(spark: SparkSession, root: str) -> DataFrame:
    return seg.answer_tiers(read_table(spark, root, "posts"), read_table(spark, root, "votes"),
                            read_table(spark, root, "comments"))


def answer_engagement_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Votes and comments per accepted answer of last year's questions, with tier labels."""
    return _tiers(spark, root)


def engagement_percentile_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Exact discrete percentile cuts (rank ceil(p*n)) of votes and comments per cohort answer."""
    counts = seg.cohort_counts(read_table(spark, root, "posts"), read_table(spark, root, "votes"),
                               read_table(spark, root, "comments"))
    return seg.percentile_cut_rows(seg.percentile_cuts(counts))


def segment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Size of each of the twelve named segments."""
    return seg.segment_totals(_tiers(spark, root))


def segment_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Intersection, union and difference counts for all 144 ordered segment pairs (432 rows)."""
    return seg.segment_matrices_long(seg.segment_pairs(_tiers(spark, root)))


def segment_matrix_intersect(spark: SparkSession, root: str) -> DataFrame:
    """The 12 x 12 intersection matrix in display form."""
    return seg.matrix_intersect(seg.segment_pairs(_tiers(spark, root)))


def segment_matrix_union(spark: SparkSession, root: str) -> DataFrame:
    """The 12 x 12 union matrix in display form (answers in A or B)."""
    return seg.matrix_union(seg.segment_pairs(_tiers(spark, root)))


def segment_matrix_minus(spark: SparkSession, root: str) -> DataFrame:
    """The 12 x 12 difference matrix in display form (answers in the row's segment and not the column's)."""
    return seg.matrix_minus(seg.segment_pairs(_tiers(spark, root)))


def segment_pair_checks(spark: SparkSession, root: str) -> DataFrame:
    """Set identities and relation class of each ordered segment pair."""
    tiers = _tiers(spark, root)
    return seg.matrix_checks(seg.segment_pairs(tiers), seg.segment_totals(tiers))


_TIERS_CTE = """
params AS (SELECT max(creationdate) AS as_of FROM posts),
cohort AS (
  SELECT DISTINCT p.acceptedanswerid AS answerid
  FROM posts p, params
  WHERE p.posttypeid = 1 AND p.acceptedanswerid > 0
    AND p.creationdate BETWEEN params.as_of - INTERVAL 1 YEAR AND params.as_of
),
counts AS (
  SELECT c.answerid,
         (SELECT count(DISTINCT v.id) FROM votes v WHERE v.postid = c.answerid) AS votes_cnt,
         (SELECT count(DISTINCT m.id) FROM comments m WHERE m.postid = c.answerid) AS comments_cnt
  FROM cohort c
),
rv AS (SELECT votes_cnt AS v, row_number() OVER (ORDER BY votes_cnt) AS r, count(*) OVER () AS n FROM counts),
rc AS (SELECT comments_cnt AS v, row_number() OVER (ORDER BY comments_cnt) AS r, count(*) OVER () AS n FROM counts),
cuts AS (
  SELECT
    (SELECT v FROM rv WHERE r = 1) AS votes_p0,
    (SELECT v FROM rv WHERE r = greatest(1, CAST(ceil(0.6 * n) AS BIGINT))) AS votes_p60,
    (SELECT v FROM rv WHERE r = greatest(1, CAST(ceil(0.9 * n) AS BIGINT))) AS votes_p90,
    (SELECT v FROM rv WHERE r = n) AS votes_p100,
    (SELECT v FROM rc WHERE r = 1) AS comments_p0,
    (SELECT v FROM rc WHERE r = greatest(1, CAST(ceil(0.8 * n) AS BIGINT))) AS comments_p80,
    (SELECT v FROM rc WHERE r = greatest(1, CAST(ceil(0.93 * n) AS BIGINT))) AS comments_p93,
    (SELECT v FROM rc WHERE r = n) AS comments_p100
),
tiers AS (
  SELECT c.answerid, c.votes_cnt, c.comments_cnt,
    CASE WHEN c.votes_cnt < k.votes_p60 THEN 'low_vote_tier'
         WHEN c.votes_cnt < k.votes_p90 THEN 'middle_vote_tier' ELSE 'high_vote_tier' END AS votes_sub_seg,
    CASE WHEN c.comments_cnt < k.comments_p80 THEN 'low_engagement'
         WHEN c.comments_cnt < k.comments_p93 THEN 'moderate_engagement' ELSE 'high_engagement' END AS comments_sub_seg
  FROM counts c, cuts k
),
segs(segment, ord, eng, vt) AS (VALUES
  ('seg1', 1, 'high_engagement', NULL), ('seg2', 2, 'low_engagement', NULL),
  ('seg3', 3, 'moderate_engagement', NULL), ('seg4', 4, NULL, 'high_vote_tier'),
  ('seg5', 5, NULL, 'low_vote_tier'), ('seg6', 6, NULL, 'middle_vote_tier'),
  ('seg7', 7, 'high_engagement', 'high_vote_tier'), ('seg8', 8, 'low_engagement', 'high_vote_tier'),
  ('seg9', 9, 'moderate_engagement', 'middle_vote_tier'), ('seg10', 10, 'low_engagement', 'middle_vote_tier'),
  ('seg11', 11, 'low_engagement', 'low_vote_tier'), ('seg12', 12, 'high_engagement', 'low_vote_tier')
),
pairs AS (
  SELECT a.segment AS a, b.segment AS b,
    count(DISTINCT CASE WHEN ia AND ib THEN answerid END) AS n_and,
    count(DISTINCT CASE WHEN ia OR ib THEN answerid END) AS n_or,
    count(DISTINCT CASE WHEN ia AND NOT ib THEN answerid END) AS n_minus
  FROM segs a CROSS JOIN segs b LEFT JOIN (
    SELECT t.answerid, sa.segment AS sa_name, sb.segment AS sb_name,
      (sa.eng IS NULL OR t.comments_sub_seg = sa.eng) AND (sa.vt IS NULL OR t.votes_sub_seg = sa.vt) AS ia,
      (sb.eng IS NULL OR t.comments_sub_seg = sb.eng) AND (sb.vt IS NULL OR t.votes_sub_seg = sb.vt) AS ib
    FROM tiers t CROSS JOIN segs sa CROSS JOIN segs sb
  ) x ON x.sa_name = a.segment AND x.sb_name = b.segment
  GROUP BY a.segment, b.segment
)
"""

ANSWER_ENGAGEMENT_TIERS_SQL = f"WITH {_TIERS_CTE} SELECT answerid, votes_cnt, comments_cnt, votes_sub_seg, comments_sub_seg FROM tiers"

ENGAGEMENT_PERCENTILE_CUTS_SQL = f"""WITH {_TIERS_CTE}
SELECT metric, cut, value FROM cuts, LATERAL (VALUES
  ('votes', 'p0', votes_p0), ('votes', 'p60', votes_p60), ('votes', 'p90', votes_p90), ('votes', 'p100', votes_p100),
  ('comments', 'p0', comments_p0), ('comments', 'p80', comments_p80), ('comments', 'p93', comments_p93),
  ('comments', 'p100', comments_p100)) AS t(metric, cut, value)
"""

SEGMENT_TOTALS_SQL = f"""WITH {_TIERS_CTE}
SELECT s.segment, count(DISTINCT t.answerid) AS answers
FROM segs s LEFT JOIN tiers t
  ON (s.eng IS NULL OR t.comments_sub_seg = s.eng) AND (s.vt IS NULL OR t.votes_sub_seg = s.vt)
GROUP BY s.segment
"""

SEGMENT_MATRICES_SQL = f"""WITH {_TIERS_CTE}
SELECT 'intersect' AS op, a AS row_segment, b AS col_segment, n_and AS n FROM pairs
UNION ALL SELECT 'union', a, b, n_or FROM pairs
UNION ALL SELECT 'minus', a, b, n_minus FROM pairs
"""


def _display_sql(value: str) -> str:
    cells = ",\n  ".join(f"max(CASE WHEN b = 'seg{i}' THEN {value} END) AS seg{i}" for i in range(1, 13))
    return f"WITH {_TIERS_CTE} SELECT a AS segment,\n  {cells}\nFROM pairs GROUP BY a"


SEGMENT_MATRIX_INTERSECT_SQL = _display_sql("n_and")
SEGMENT_MATRIX_UNION_SQL = _display_sql("n_or")
SEGMENT_MATRIX_MINUS_SQL = _display_sql("n_minus")

SEGMENT_PAIR_CHECKS_SQL = f"""WITH {_TIERS_CTE},
sizes AS (
  SELECT s.segment, count(DISTINCT t.answerid) AS n FROM segs s LEFT JOIN tiers t
    ON (s.eng IS NULL OR t.comments_sub_seg = s.eng) AND (s.vt IS NULL OR t.votes_sub_seg = s.vt)
  GROUP BY s.segment
)
SELECT p.a, p.b, p.n_and, p.n_or, p.n_minus,
  (p.n_or = sa.n + sb.n - p.n_and AND p.n_minus = sa.n - p.n_and AND p.n_and = q.n_and) AS identities_hold,
  CASE WHEN p.n_and = 0 THEN 'disjoint'
       WHEN p.n_and = sa.n AND p.n_and = sb.n THEN 'equal'
       WHEN p.n_and = sa.n THEN 'contained'
       WHEN p.n_and = sb.n THEN 'contains'
       ELSE 'overlapping' END AS relation
FROM pairs p JOIN sizes sa ON sa.segment = p.a JOIN sizes sb ON sb.segment = p.b
JOIN pairs q ON q.a = p.b AND q.b = p.a
"""
