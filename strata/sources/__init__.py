"""Readers and writers for the forum dump and the tables the jobs derive from it."""

from strata.sources.forum import (
    FORUM_FKS,
    FORUM_TABLES,
    KEYED_TABLES,
    ColumnSpec,
    ForeignKey,
    TableSpec,
    read_table,
    read_tables,
    table_path,
    typed_scan,
)
from strata.sources.sinks import read_parquet, snapshot_copy, write_parquet

__all__ = [
    "FORUM_FKS",
    "FORUM_TABLES",
    "KEYED_TABLES",
    "ColumnSpec",
    "ForeignKey",
    "TableSpec",
    "read_table",
    "read_tables",
    "table_path",
    "typed_scan",
    "read_parquet",
    "snapshot_copy",
    "write_parquet",
]
