"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

FORUM = ("users", "posts", "posthistory", "comments", "votes", "badges", "postlinks", "tags",
         "posttypes", "posthistorytypes", "exec_plans")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test dump, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FORUM:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, (int,)):
        return (2, v)
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x) for x in v))
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return (4, tuple(_norm(x) for x in v.tolist()))
    except ImportError:
        pass
    if hasattr(v, "__float__") and not isinstance(v, str):
        return (2, round(float(v), 6))
    return (5, str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = duck_rows(root, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = normalised(spark_df.collect())
    exp = normalised(expected)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}"
        )
