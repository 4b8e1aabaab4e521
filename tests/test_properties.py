"""Laws the jobs must keep, and the shape of their plans."""

from __future__ import annotations

import os

import duckdb
import pytest

from builders import schema_of
from helpers import data_dir
from strata.functions.columns import five_year_eras
from strata.jobs import batching as batching_jobs
from strata.jobs import erasure as erasure_jobs
from strata.jobs import layouts as layout_jobs
from strata.jobs import segments as segment_jobs
from strata.jobs import sketches as sketch_jobs
from strata.operators import erasure, integrity, layouts
from strata.session import new_run_dir, stored_once
from strata.sources import FORUM_FKS, read_table
from strata.streaming import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_erasure_is_idempotent_and_adds_no_orphans(spark):
    root = data_dir("odd")
    tables, ids, steps = erasure_jobs._member_erasure(spark, root)
    kept = erasure.survivors(tables, steps)
    again = erasure.erase_steps(kept, FORUM_FKS, "users", ids)
    assert sum(r["rows"] for r in erasure.dry_run(kept, again).collect()) == 0
    before = {(r["child_table"], r["child_column"]): r["orphan_rows"]
              for r in integrity.fk_orphans(tables, FORUM_FKS).collect()}
    after = {(r["child_table"], r["child_column"]): r["orphan_rows"]
             for r in integrity.fk_orphans(kept, FORUM_FKS).collect()}
    assert all(after[k] <= before[k] for k in before)


def test_range_hash_layout_reads_back_every_row(spark):
    root = data_dir("sf0.001")
    posts = read_table(spark, root, "posts")
    layout, _ = layout_jobs._stored_range_hash(spark, root)
    assert layout.drop("era", "bucket").exceptAll(posts).count() == 0
    assert posts.exceptAll(layout.drop("era", "bucket")).count() == 0


def _partition_filters(df) -> str:
    import re

    plan = _plan(df)
    found = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert found, plan
    return " ".join(found)


def test_owner_scan_opens_one_era_and_one_bucket(spark):
    filters = _partition_filters(layout_jobs.posts_range_hash_scan(spark, data_dir("sf0.001")))
    assert "era" in filters and "2010to2015" in filters and "bucket" in filters
    assert "2005to2010" not in filters and "2015to2020" not in filters


def test_type_scan_opens_one_leaf(spark):
    filters = _partition_filters(layout_jobs.history_range_list_scan(spark, data_dir("sf0.001")))
    assert "2010to2015" in filters and "grp" in filters and "= 2)" in filters


def test_a_layout_is_written_again_only_when_its_table_changes(spark, tmp_path):
    table, written = str(tmp_path / "t.parquet"), []
    write = lambda path: (written.append(path), spark.read.parquet(table).write.parquet(path))
    for rows in (5, 0, 3, 0):
        if rows:
            spark.range(rows).write.mode("append").parquet(table)
        path = stored_once(spark.read.parquet(table), "test_layout", write)
        assert spark.read.parquet(path).count() == spark.read.parquet(table).count()
    assert len(written) == 2
    # A folder without its mark, as an interrupted run leaves it, is not read.
    spark.range(1).write.mode("append").parquet(table)
    with pytest.raises(ZeroDivisionError):
        stored_once(spark.read.parquet(table), "test_layout", lambda path: (write(path), 1 / 0))
    assert stored_once(spark.read.parquet(table), "test_layout", write) == written[-1] != written[-2]


def test_layout_refuses_bad_dates_before_writing(spark, tmp_path):
    df = spark.createDataFrame([(1, None)], "id bigint, creationdate timestamp_ntz")
    path = str(tmp_path / "layout")
    with pytest.raises(layouts.LayoutError):
        layouts.write_range_list(df, "creationdate", five_year_eras(), "id", (1,), path)
    assert not os.path.exists(path)


@pytest.mark.parametrize("job", [segment_jobs.segment_matrices, batching_jobs.family_batches,
                                 erasure_jobs.erase_user_dry_run])
def test_no_python_in_built_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_estimates_are_inside_their_error_bounds(spark, scale):
    root = data_dir(scale)
    con = duckdb.connect()
    exact_families = con.execute(
        f"SELECT count(DISTINCT CASE WHEN parentid > 0 THEN parentid ELSE id END) FROM '{root}/posts.parquet'"
    ).fetchone()[0]
    est = sketch_jobs.distinct_families_approx(spark, root).first()["families"]
    assert abs(est - exact_families) <= 0.02 * exact_families
    shares = dict(con.execute(
        f"SELECT userid, count(*) / (SELECT count(*) FROM '{root}/posthistory.parquet') "
        f"FROM '{root}/posthistory.parquet' WHERE userid IS NOT NULL GROUP BY userid"
    ).fetchall())
    got = {r["userid"]: r["share"] for r in sketch_jobs.history_heavy_users_approx(spark, root).collect()}
    assert {u for u, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[u] >= 0.009 and abs(shares[u] - s) <= 0.001 for u, s in got.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approximate_cuts_are_within_rank_error(spark, scale):
    root = data_dir(scale)
    tiers = segment_jobs.answer_engagement_tiers(spark, root).collect()
    counts = {"votes": sorted(r["votes_cnt"] for r in tiers), "comments": sorted(r["comments_cnt"] for r in tiers)}
    for r in sketch_jobs.engagement_percentile_cuts_approx(spark, root).collect():
        values = counts[r["metric"]]
        n = len(values)
        p = int(r["cut"][1:]) / 100
        target = max(1, -(-int(round(p * 100)) * n // 100))
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(k - target) <= 0.01 * n for k in ranks), (r, target)


def _source(spark, folder, parts):
    schema = schema_of("votes")
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/part{i}")
    return schema


def test_votes_stream_keeps_each_id_once_across_restarts(spark):
    # Made-up votes arriving in three files; the third repeats ids of the first and has a null id.
    run = new_run_dir(spark, "stream_test")
    src = f"{run}/source"
    schema = _source(spark, src, [[(1, 10, 2, 5, None, None), (2, 10, 2, 6, None, None)],
                                  [(3, 11, 3, 7, None, None), (3, 11, 3, 7, None, None)]])
    out = ingest.dedup_stream(spark, f"{src}/*", schema, f"{run}/t", f"{run}/q", f"{run}/ck", max_files=1)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3]
    spark.createDataFrame([(1, 10, 2, 5, None, None), (None, 12, 2, 8, None, None), (4, 12, 2, 8, None, None)],
                          schema).coalesce(1).write.parquet(f"{src}/part9")
    out = ingest.dedup_stream(spark, f"{src}/*", schema, f"{run}/t", f"{run}/q", f"{run}/ck", max_files=1)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4]
    assert spark.read.parquet(f"{run}/q").count() == 1


def test_running_counts_survive_a_restart(spark):
    run = new_run_dir(spark, "count_stream_test")
    src = f"{run}/source"
    schema = schema_of("posthistory")
    rows = [(i, t, 1, None, None, None, None, None, None, None) for i, t in enumerate([1, 2, 2, 7, None])]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/a")
    first = ingest.group_counts_stream(spark, f"{src}/*", schema, "posthistorytypeid", (1, 2, 3, 5),
                                       f"{run}/out", f"{run}/ck")
    assert dict((r["grp"], r["rows"]) for r in first.collect()) == {"1": 1, "2": 2, "3": 0, "5": 0, "def": 1}
    spark.createDataFrame(rows[:2], schema).coalesce(1).write.parquet(f"{src}/b")
    second = ingest.group_counts_stream(spark, f"{src}/*", schema, "posthistorytypeid", (1, 2, 3, 5),
                                        f"{run}/out", f"{run}/ck")
    assert dict((r["grp"], r["rows"]) for r in second.collect()) == {"1": 2, "2": 3, "3": 0, "5": 0, "def": 1}


def test_rows_set_aside_are_stored_once_across_restarts(spark):
    run = new_run_dir(spark, "set_aside")
    schema = spark.createDataFrame([], "id bigint, n int").schema
    for n in (1, 2):
        spark.createDataFrame([(None, n), (None, n), (n, n)], schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        for _ in range(2):
            out = ingest.dedup_stream(spark, f"{run}/in", schema, f"{run}/t", f"{run}/q", f"{run}/ck")
    assert sorted(r["n"] for r in spark.read.parquet(f"{run}/q").collect()) == [1, 1, 2, 2] and out.count() == 2
