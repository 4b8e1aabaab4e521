"""Jobs: posts as they stood at a date and in every version, closings, the post-tag link table, duplicate questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.columns import ntz
from strata.operators import posts, revisions
from strata.session import written
from strata.sources import read_table


def posts_at_date(spark: SparkSession, root: str) -> DataFrame:
    """Title, body and tags of every post as they stood at the start of 2015."""
    return posts.posts_at(read_table(spark, root, "posthistory"), ntz("2015-01-01 00:00:00"))


def post_tags_build(spark: SparkSession, root: str) -> DataFrame:
    """Writes the link table between posts and tags, and returns it as stored."""
    return written(posts.post_tags(read_table(spark, root, "posts"), read_table(spark, root, "tags")), "post_tags")


def duplicate_question_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Posts grouped with all posts that they duplicate, directly or through others."""
    return posts.duplicate_clusters(read_table(spark, root, "postlinks"))


def post_versions(spark: SparkSession, root: str) -> DataFrame:
    """Writes every version of every post with the time it was valid, and returns the table as stored."""
    return written(revisions.post_versions(read_table(spark, root, "posthistory"), read_table(spark, root, "comments")), "post_versions")


def closure_periods(spark: SparkSession, root: str) -> DataFrame:
    """When and why posts were closed, until when, and how they were edited meanwhile."""
    return revisions.closure_periods(read_table(spark, root, "posthistory"))


POSTS_AT_DATE_SQL = """
WITH h AS (
  SELECT DISTINCT ON (id) * FROM posthistory
  WHERE postid IS NOT NULL AND creationdate < TIMESTAMP '2015-01-01' AND posthistorytypeid BETWEEN 1 AND 9
),
f AS (SELECT *, row_number() OVER (PARTITION BY postid, posthistorytypeid % 3 ORDER BY creationdate DESC, id DESC) AS back FROM h)
SELECT postid, max(text) FILTER (WHERE back = 1 AND posthistorytypeid % 3 = 1) AS title,
       max(text) FILTER (WHERE back = 1 AND posthistorytypeid % 3 = 2) AS body,
       max(text) FILTER (WHERE back = 1 AND posthistorytypeid % 3 = 0) AS tags,
       count(*) AS revisions, max(creationdate) AS revised_at
FROM f GROUP BY postid
"""

POST_TAGS_BUILD_SQL = """
WITH l AS (SELECT DISTINCT id AS postid, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tagname FROM posts)
SELECT postid, tagname, (SELECT min(id) FROM tags t WHERE t.tagname = l.tagname) AS tagid FROM l
"""

DUPLICATE_QUESTION_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT postid AS a, relatedpostid AS b FROM postlinks
  WHERE linktypeid = 3 AND postid > 0 AND relatedpostid > 0 AND postid <> relatedpostid
),
both_ways AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reached(a, b) AS (SELECT a, b FROM both_ways UNION SELECT r.a, w.b FROM reached r JOIN both_ways w ON w.a = r.b)
SELECT a AS postid, min(b) AS cluster_id, count(*) AS cluster_posts FROM reached GROUP BY a
"""

POST_VERSIONS_SQL = """
WITH h AS (
  SELECT DISTINCT ON (id) * FROM posthistory
  WHERE postid IS NOT NULL AND creationdate IS NOT NULL AND posthistorytypeid BETWEEN 1 AND 9
),
v AS (
  SELECT postid, row_number() OVER w AS version, creationdate AS valid_from, lead(creationdate) OVER w AS valid_to
  FROM (SELECT DISTINCT postid, creationdate FROM h) WINDOW w AS (PARTITION BY postid ORDER BY creationdate)
),
f AS (
  SELECT v.postid, version, posthistorytypeid % 3 AS field, text,
         row_number() OVER (PARTITION BY v.postid, version, posthistorytypeid % 3 ORDER BY creationdate DESC, id DESC) AS back
  FROM v JOIN h ON h.postid = v.postid AND h.creationdate <= v.valid_from
),
c AS (
  SELECT v.postid, version, count(*) AS comments FROM v JOIN comments c
  ON c.postid = v.postid AND c.creationdate >= valid_from AND (valid_to IS NULL OR c.creationdate < valid_to) GROUP BY ALL
)
SELECT v.postid, v.version, valid_from, valid_to, max(text) FILTER (WHERE field = 1) AS title, max(text) FILTER (WHERE field = 2) AS body,
       max(text) FILTER (WHERE field = 0) AS tags, coalesce(any_value(c.comments), 0) AS comments
FROM v JOIN f ON f.postid = v.postid AND f.version = v.version AND back = 1
LEFT JOIN c ON c.postid = v.postid AND c.version = v.version
GROUP BY v.postid, v.version, valid_from, valid_to
"""

CLOSURE_PERIODS_SQL = """
WITH h AS (
  SELECT DISTINCT ON (id) *, {'at': creationdate, 'id': id} AS place FROM posthistory
  WHERE postid IS NOT NULL AND creationdate IS NOT NULL AND posthistorytypeid BETWEEN 4 AND 11
),
s AS (
  SELECT *, lag(posthistorytypeid, 1, 11) OVER (PARTITION BY postid ORDER BY place) AS before FROM h WHERE posthistorytypeid >= 10
),
c AS (
  SELECT postid, row_number() OVER (PARTITION BY postid ORDER BY place) AS period, creationdate AS closed_at, comment AS reason, place
  FROM s WHERE posthistorytypeid = 10 AND before = 11
),
p AS (
  SELECT c.postid, period, closed_at, reason, c.place, min(r.place) AS reopened
  FROM c LEFT JOIN h r ON r.postid = c.postid AND r.posthistorytypeid = 11 AND r.place > c.place GROUP BY ALL
)
SELECT p.postid, period, closed_at, reason, reopened.at AS reopened_at, count(e.id) AS edits, count(DISTINCT e.userid) AS editors
FROM p LEFT JOIN h e ON e.postid = p.postid AND e.posthistorytypeid < 10 AND e.place > p.place AND (reopened IS NULL OR e.place < reopened)
GROUP BY ALL
"""
