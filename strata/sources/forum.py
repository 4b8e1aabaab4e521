"""The forum dump: table names, declared column types and constraints, and readers.

The declarations follow the forum's published schema with ids widened to bigint.
Nothing here reads data until an action runs; every reader is a plain Parquet scan,
so filters and column pruning reach the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    not_null: bool = False
    max_len: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ("id",)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


@dataclass(frozen=True)
class ForeignKey:
    """child.column refers to parent.parent_column; tuples of columns match by position."""

    child: str
    column: str | tuple[str, ...]
    parent: str
    parent_column: str | tuple[str, ...] = "id"

    @property
    def label(self) -> str:
        return f"{self.child}.{key_name(self.column)}"


def key_columns(column: str | tuple[str, ...]) -> tuple[str, ...]:
    """The columns of a simple or composite key."""
    return (column,) if isinstance(column, str) else column


def key_name(column: str | tuple[str, ...]) -> str:
    return "+".join(key_columns(column))


def _c(name, type_, not_null=False, max_len=None, default=None):
    return ColumnSpec(name, type_, not_null, max_len, default)


# Declared columns of the forum tables: type, not-null and character limits (varchar(n)).
FORUM_TABLES: dict[str, TableSpec] = {
    "users": TableSpec("users", (
        _c("id", "bigint", True), _c("reputation", "int"), _c("creationdate", "timestamp_ntz"),
        _c("displayname", "string", max_len=40), _c("lastaccessdate", "timestamp_ntz"),
        _c("websiteurl", "string", max_len=200), _c("location", "string", max_len=100),
        _c("aboutme", "string"), _c("views", "int"), _c("upvotes", "int"), _c("downvotes", "int"),
        _c("profileimageurl", "string", max_len=200), _c("emailhash", "string", max_len=32),
        _c("accountid", "bigint"),
    )),
    "posts": TableSpec("posts", (
        _c("id", "bigint", True), _c("posttypeid", "smallint", True), _c("acceptedanswerid", "bigint"),
        _c("parentid", "bigint"), _c("creationdate", "timestamp_ntz", True), _c("deletiondate", "timestamp_ntz"),
        _c("score", "int"), _c("viewcount", "int"), _c("body", "string"),
        _c("owneruserid", "bigint", default=0), _c("ownerdisplayname", "string", max_len=40),
        _c("lasteditoruserid", "bigint"), _c("lasteditordisplayname", "string", max_len=40),
        _c("lasteditdate", "timestamp_ntz"), _c("lastactivitydate", "timestamp_ntz"),
        _c("title", "string", max_len=250), _c("tags", "string", max_len=250), _c("answercount", "int"),
        _c("commentcount", "int"), _c("favoritecount", "int"), _c("closeddate", "timestamp_ntz"),
        _c("communityowneddate", "timestamp_ntz"), _c("contentlicense", "string", max_len=12),
    )),
    "posthistory": TableSpec("posthistory", (
        _c("id", "bigint", True), _c("posthistorytypeid", "int"), _c("postid", "bigint"),
        _c("revisionguid", "string"), _c("creationdate", "timestamp_ntz"), _c("userid", "bigint"),
        _c("userdisplayname", "string", max_len=40), _c("comment", "string"), _c("text", "string"),
        _c("contentlicense", "string"),
    )),
    "comments": TableSpec("comments", (
        _c("id", "bigint", True), _c("postid", "bigint"), _c("score", "int"), _c("text", "string", max_len=600),
        _c("creationdate", "timestamp_ntz"), _c("userdisplayname", "string", max_len=40), _c("userid", "bigint"),
        _c("contentlicense", "string", max_len=12),
    )),
    "votes": TableSpec("votes", (
        _c("id", "bigint", True), _c("postid", "bigint"), _c("votetypeid", "smallint"), _c("userid", "bigint"),
        _c("creationdate", "timestamp_ntz"), _c("bountyamount", "int"),
    )),
    "badges": TableSpec("badges", (
        _c("id", "bigint", True), _c("userid", "bigint"), _c("name", "string", max_len=50),
        _c("date", "timestamp_ntz"), _c("class", "smallint"), _c("tagbased", "boolean"),
    )),
    "postlinks": TableSpec("postlinks", (
        _c("id", "bigint", True), _c("creationdate", "timestamp_ntz"), _c("postid", "bigint"),
        _c("relatedpostid", "bigint"), _c("linktypeid", "smallint"),
    )),
    "tags": TableSpec("tags", (
        _c("id", "bigint", True), _c("tagname", "string", True, 35), _c("count", "int", True),
        _c("excerptpostid", "bigint"), _c("wikipostid", "bigint"), _c("ismoderatoronly", "boolean"),
        _c("isrequired", "boolean"),
    )),
    "posttypes": TableSpec("posttypes", (_c("id", "smallint", True), _c("type", "string", True))),
    "posthistorytypes": TableSpec("posthistorytypes", (_c("id", "int", True), _c("type", "string", True))),
    "exec_plans": TableSpec("exec_plans", (
        _c("grouping", "string", True), _c("plan_type", "string", True), _c("plan", "string", True),
        _c("creationdate", "timestamp_ntz", True),
    ), key=()),
}

# The ten declared foreign keys, in the order the forum schema declares them.
FORUM_FKS: tuple[ForeignKey, ...] = (
    ForeignKey("comments", "userid", "users"),
    ForeignKey("badges", "userid", "users"),
    ForeignKey("posts", "owneruserid", "users"),
    ForeignKey("votes", "userid", "users"),
    ForeignKey("comments", "postid", "posts"),
    ForeignKey("postlinks", "postid", "posts"),
    ForeignKey("postlinks", "relatedpostid", "posts"),
    ForeignKey("tags", "excerptpostid", "posts"),
    ForeignKey("tags", "wikipostid", "posts"),
    ForeignKey("votes", "postid", "posts"),
)

# Tables with an id primary key, as checked by the integrity jobs.
KEYED_TABLES = ("users", "posts", "posthistory", "comments", "votes", "badges", "postlinks", "tags")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path a file stream can read for a dump table: its folder, or a glob naming its one file
    (a stream source lists a folder; the one-character class makes the file name a pattern)."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A dump table as stored: one Parquet file or folder per table below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def typed_scan(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The table with its declared columns and types, in declared order.

    A declared column missing from the input takes its declared default (typed null if none);
    columns the declaration does not know are dropped.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for c in spec.columns:
        if c.name.lower() in present:
            cols.append(F.col(present[c.name.lower()]).cast(c.type).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.type).alias(c.name))
    return df.select(*cols)
