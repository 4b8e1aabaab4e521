"""Jobs: member scoring over one window and over consecutive ones, members' latest scores and their active spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.columns import ntz
from strata.operators import day_scores, scoring
from strata.session import new_run_dir
from strata.sources import read_tables

WINDOW = ("2014-01-01 00:00:00", "2014-04-01 00:00:00")
MONTHLY_WINDOWS = (
    ("2014-01-01 00:00:00", "2014-02-01 00:00:00"),
    ("2014-02-01 00:00:00", "2014-03-01 00:00:00"),
    ("2014-03-01 00:00:00", "2014-04-01 00:00:00"),
)


def _sources(spark: SparkSession, root: str):
    t = read_tables(spark, root, ("posts", "votes", "comments"))
    return t["posts"], t["votes"], t["comments"]


def user_score_events(spark: SparkSession, root: str) -> DataFrame:
    """Point-earning events of the first quarter of 2014 per member."""
    posts, votes, comments = _sources(spark, root)
    return scoring.score_events(posts, votes, comments, *WINDOW, horizon=ntz(WINDOW[0]))


def score_windows(spark: SparkSession, root: str, windows, history_path: str) -> DataFrame:
    """Scores ``windows`` in order into the history at ``history_path`` and returns the history.

    A marker is written after each window is stored, so a restarted run resumes with the first
    window not yet stored; rerunning a stored window would append nothing anyway.
    """
    posts, votes, comments = _sources(spark, root)
    for ts1, ts2 in windows:
        marker = f"{history_path}_windows/{ts1[:10]}_{ts2[:10]}"
        if scoring.path_exists(spark, marker):
            continue
        scoring.score_window(spark, posts, votes, comments, ts1, ts2, history_path)
        spark.createDataFrame([(ts1, ts2)], "ts1 string, ts2 string").write.json(marker)
    history = scoring.read_history(spark, history_path)
    if history is None:
        return spark.createDataFrame([], scoring.HISTORY_SCHEMA)
    return history


def score_window(spark: SparkSession, root: str) -> DataFrame:
    """Scores the first quarter of 2014 from an empty history; returns the stored rows."""
    return score_windows(spark, root, [WINDOW], new_run_dir(spark, "score_history"))


def score_windows_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Scores January, February and March 2014 in turn, each continuing from the stored history."""
    return score_windows(spark, root, MONTHLY_WINDOWS, new_run_dir(spark, "score_history"))


def activity_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every member's active spells, parted by at least thirty idle days: who went quiet, and who came back."""
    return day_scores.activity_spells(day_scores.points(*_sources(spark, root)))


def latest_user_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each member's total and idle streak after the three monthly windows."""
    return scoring.latest_scores(score_windows_incremental(spark, root))


_EVENTS = """
acc AS (SELECT DISTINCT acceptedanswerid AS aid FROM posts
        WHERE creationdate >= TIMESTAMP '2014-01-01' AND acceptedanswerid > 0),
ev AS (
  SELECT owneruserid AS user_id, creationdate, id AS postid, 'asked' AS action, 3 AS score FROM posts
  WHERE creationdate >= TIMESTAMP '2014-01-01' AND creationdate < TIMESTAMP '2014-04-01'
    AND owneruserid > 0 AND id > 0 AND parentid = 0
  UNION ALL
  SELECT owneruserid, creationdate, id,
         CASE WHEN id IN (SELECT aid FROM acc) THEN 'accepted answer' ELSE 'not accepted answer' END,
         CASE WHEN id IN (SELECT aid FROM acc) THEN 10 ELSE 5 END FROM posts
  WHERE creationdate >= TIMESTAMP '2014-01-01' AND creationdate < TIMESTAMP '2014-04-01'
    AND owneruserid > 0 AND id > 0 AND parentid > 0
  UNION ALL
  SELECT userid, creationdate, postid, 'voted', 1 FROM votes
  WHERE creationdate >= TIMESTAMP '2014-01-01' AND creationdate < TIMESTAMP '2014-04-01' AND userid > 0 AND postid > 0
  UNION ALL
  SELECT userid, creationdate, postid, 'commented', 2 FROM comments
  WHERE creationdate >= TIMESTAMP '2014-01-01' AND creationdate < TIMESTAMP '2014-04-01' AND userid > 0 AND postid > 0
)
"""

USER_SCORE_EVENTS_SQL = f"WITH {_EVENTS} SELECT * FROM ev"

SCORE_WINDOW_SQL = f"""WITH RECURSIVE {_EVENTS},
cal AS (
  SELECT CAST(unnest(generate_series(CAST(min(CAST(creationdate AS DATE)) AS TIMESTAMP),
                                     CAST(max(CAST(creationdate AS DATE)) AS TIMESTAMP), INTERVAL 1 DAY)) AS TIMESTAMP) AS day
  FROM ev
),
firsts AS (SELECT user_id, min(creationdate) AS first_ts FROM ev GROUP BY user_id),
idle AS (
  SELECT f.user_id, c.day AS creationdate, CAST(NULL AS BIGINT) AS postid, 'idle' AS action, 0 AS score
  FROM firsts f JOIN cal c ON CAST(c.day AS DATE) > CAST(f.first_ts AS DATE)
  WHERE NOT EXISTS (SELECT 1 FROM ev e WHERE e.user_id = f.user_id AND CAST(e.creationdate AS DATE) = CAST(c.day AS DATE))
),
allr AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY creationdate, postid NULLS LAST, action) AS rwn
  FROM (SELECT * FROM ev UNION ALL SELECT * FROM idle)
),
run AS (
  SELECT user_id, rwn, creationdate, postid, action, score,
         CAST(greatest(0, score) AS BIGINT) AS tot,
         CASE WHEN action = 'idle' THEN 1 ELSE 0 END AS k
  FROM allr WHERE rwn = 1
  UNION ALL
  SELECT a.user_id, a.rwn, a.creationdate, a.postid, a.action, a.score,
         greatest(0, r.tot + a.score - CASE WHEN a.action = 'idle' AND r.k + 1 = 30 THEN 5 ELSE 0 END),
         CASE WHEN a.action = 'idle' THEN (CASE WHEN r.k + 1 = 30 THEN 0 ELSE r.k + 1 END) ELSE 0 END
  FROM run r JOIN allr a ON a.user_id = r.user_id AND a.rwn = r.rwn + 1
)
SELECT user_id, creationdate, postid, action, score, tot,
       CASE WHEN action = 'idle' THEN -1 ELSE 0 END AS idle_score, -k AS tot_idle_score, rwn
FROM run
"""

ACTIVITY_SPELLS_SQL = """
WITH e AS (
  SELECT owneruserid AS user_id, id AS postid, creationdate, CASE WHEN parentid = 0 THEN 3
         WHEN id IN (SELECT acceptedanswerid FROM posts WHERE acceptedanswerid > 0) THEN 10 ELSE 5 END AS points
  FROM posts WHERE parentid >= 0
  UNION ALL SELECT userid, postid, creationdate, 1 FROM votes
  UNION ALL SELECT userid, postid, creationdate, 2 FROM comments
),
d AS (
  SELECT user_id, creationdate::DATE AS day, count(*) AS events, sum(points)::BIGINT AS points
  FROM e WHERE user_id > 0 AND postid > 0 AND creationdate IS NOT NULL GROUP BY ALL
),
-- The number of event days after which thirty idle days follow, counted before each day.
s AS (
  SELECT *, 1 + (SELECT count(*) FROM d a WHERE a.user_id = d.user_id AND a.day < d.day AND NOT EXISTS (
    SELECT 1 FROM d b WHERE b.user_id = a.user_id AND b.day > a.day AND b.day <= a.day + 30)) AS spell
  FROM d
),
g AS (
  SELECT user_id, spell, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days,
         sum(events)::BIGINT AS events, sum(points)::BIGINT AS points
  FROM s GROUP BY ALL
)
SELECT g.*, CASE WHEN n.user_id IS NULL THEN (SELECT max(day) FROM d) - g.last_day ELSE n.first_day - g.last_day - 1 END AS idle_days,
       n.user_id IS NOT NULL AS returned
FROM g LEFT JOIN g n ON n.user_id = g.user_id AND n.spell = g.spell + 1
"""
