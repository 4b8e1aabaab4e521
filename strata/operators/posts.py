"""Posts as content: their text at a date, their tags as a link table, and groups of duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components

#: Fields of a post in the order in which the revision types 1 to 9 set them: initial, edit, rollback.
FIELDS = ("title", "body", "tags")


def posts_at(history: DataFrame, until: Column) -> DataFrame:
    """Title, body and tags of every post as the revisions before ``until`` left them.

    Returns postid, the three fields, revisions and revised_at. The latest revision of a field
    (by date, then id) holds its value, also if that is null; copies of a revision count once.
    The latest revisions are found from dates and ids alone, so only their texts are shuffled.
    """
    kind = F.col("posthistorytypeid")
    rows = history.filter(F.col("postid").isNotNull() & (F.col("creationdate") < until) & kind.between(1, 9))
    when, field = F.struct("creationdate", "id"), (kind - 1) % 3
    latest = rows.groupBy("postid").agg(
        F.count_distinct("id").alias("revisions"), F.max("creationdate").alias("revised_at"),
        *(F.max(F.when(field == i, when)).alias(f"_{name}") for i, name in enumerate(FIELDS)),
    )
    ids = latest.select(F.explode(F.array(*(f"_{name}.id" for name in FIELDS))).alias("id")).filter("id is not null")
    texts = rows.join(ids, "id", "left_semi").groupBy(F.col("postid").alias("_post")).agg(
        *(F.max(F.when(field == i, F.col("text"))).alias(name) for i, name in enumerate(FIELDS))
    )
    return latest.join(texts, F.col("postid") == F.col("_post")).select("postid", *FIELDS, "revisions", "revised_at")


def post_tags(posts: DataFrame, tags: DataFrame) -> DataFrame:
    """One row (postid, tagname, tagid) per post and different name in its list ``<a><b>``.

    ``tagid`` is the lowest id of the tags with exactly that name, null if there is none.
    """
    names = F.regexp_extract_all("tags", F.lit("<([^<>]+)>"), F.lit(1))
    links = posts.select(F.col("id").alias("postid"), F.explode(F.array_distinct(names)).alias("tagname")).distinct()
    return links.join(tags.groupBy("tagname").agg(F.min("id").alias("tagid")), "tagname", "left").select("postid", "tagname", "tagid")


def duplicate_clusters(links: DataFrame, duplicate_type: int = 3) -> DataFrame:
    """postid, cluster_id (its lowest post) and cluster_posts for all posts that duplicate links connect."""
    pairs = links.filter((F.col("linktypeid") == duplicate_type) & (F.col("postid") > 0) & (F.col("relatedpostid") > 0))
    found = connected_components(pairs, "postid", "relatedpostid")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_posts"))
    return found.join(sizes, "component").select(F.col("node").alias("postid"), F.col("component").alias("cluster_id"), "cluster_posts")
