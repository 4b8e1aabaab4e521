"""Every job with reference SQL gives the same rows as DuckDB over the same tables.

Runs on the smallest scale and on the copy with nulls, repeated rows and repeated keys.
Jobs that must refuse rows they cannot place (null or out-of-range dates) are checked for
that refusal where the data has such rows.
"""

import pytest

from helpers import assert_same, data_dir, duck_rows
from strata.jobs import (
    archive,
    batching,
    erasure,
    integrity,
    layouts,
    maxima,
    milestones,
    plan_log,
    posts,
    scoring,
    segments,
    streams,
)
from strata.operators.archive import ArchiveError
from strata.operators.layouts import LayoutError

JOBS = [
    (m, name)
    for m in (segments, maxima, layouts, erasure, archive, integrity, milestones, batching, plan_log, posts, scoring, streams)
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and callable(getattr(m, name[:-4].lower(), None))
]

# On data with null or out-of-range dates these jobs refuse to write anything.
REFUSE_BAD_DATES = {
    "history_range_list_layout": LayoutError,
    "history_range_list_scan": LayoutError,
    "posts_range_hash_layout": LayoutError,
    "posts_range_hash_scan": LayoutError,
    "archive_build": ArchiveError,
    "retention_drop": ArchiveError,
    "retention_drop_dangling": ArchiveError,
    "archive_era_check": ArchiveError,
    "erase_user_archive": ArchiveError,
}

BAD_DATES_SQL = {
    "history_range_list": "SELECT count(*) FROM posthistory WHERE creationdate IS NULL OR creationdate < '2005-01-01' "
                          "OR creationdate >= '2025-01-01'",
    "posts_range_hash": "SELECT count(*) FROM posts WHERE creationdate IS NULL OR creationdate < '2005-01-01' "
                        "OR creationdate >= '2025-01-01'",
    "archive": "SELECT count(*) FROM posts WHERE lastactivitydate IS NULL OR lastactivitydate < '2005-01-01' "
               "OR lastactivitydate >= '2025-01-01'",
}


def _has_bad_dates(root: str, name: str) -> bool:
    key = "history_range_list" if name.startswith("history_range_list") else (
        "posts_range_hash" if name.startswith("posts_range_hash") else "archive")
    return duck_rows(root, BAD_DATES_SQL[key])[1][0][0] > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n[:-4].lower() for _, n in JOBS])
def test_job_matches_reference_sql(spark, scale, module, name):
    root = data_dir(scale)
    job = getattr(module, name[:-4].lower())
    query = name[:-4].lower()
    if query in REFUSE_BAD_DATES and _has_bad_dates(root, query):
        with pytest.raises(REFUSE_BAD_DATES[query]):
            job(spark, root).collect()
        return
    assert_same(job(spark, root), root, getattr(module, name))
