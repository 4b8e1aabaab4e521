"""Operators on small inputs whose answers follow by hand from the rules (inputs made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from builders import table, ts
from strata.functions.columns import five_year_eras
from strata.operators import archive, batching, erasure, layouts, maxima, milestones, segments
from strata.plans import plan_log
from strata.sources import FORUM_FKS


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_erasure_removes_reaching_rows_once_and_keeps_others_answers(spark):
    t = {
        "users": table(spark, "users", [{"id": 1}, {"id": 2}]),
        "posts": table(spark, "posts", [
            {"id": 10, "posttypeid": 1, "parentid": 0, "owneruserid": 1, "creationdate": ts("2020-01-01")},
            {"id": 11, "posttypeid": 2, "parentid": 10, "owneruserid": 2, "creationdate": ts("2020-01-02")},
        ]),
        "comments": table(spark, "comments", [{"id": 100, "postid": 10, "userid": 2}, {"id": 101, "postid": 10, "userid": 1}]),
        "votes": table(spark, "votes", [{"id": 200, "postid": 10, "userid": 2}]),
        "badges": table(spark, "badges", []),
        "postlinks": table(spark, "postlinks", []),
        "tags": table(spark, "tags", []),
    }
    ids = t["users"].filter(F.col("id") == 1).select(F.col("id").alias("k"))
    steps = erasure.erase_steps(t, FORUM_FKS, "users", ids)
    assert [(s.step, s.table, s.column) for s in steps][:2] == [(1, "comments", "postid"), (2, "postlinks", "postid")]
    assert len(steps) == 11
    removed = _rows(erasure.removed_rows(t, steps), "table_name", "id", "step")
    assert removed == [("comments", 100, 1), ("comments", 101, 1), ("posts", 10, 9), ("users", 1, 11), ("votes", 200, 6)]
    kept = erasure.survivors(t, steps)
    assert _rows(kept["posts"], "id") == [(11,)]
    # Erasing again from the survivors removes nothing.
    again = erasure.erase_steps(kept, FORUM_FKS, "users", ids)
    assert sum(r["rows"] for r in erasure.dry_run(kept, again).collect()) == 0


def test_erasure_rejects_cyclic_keys(spark):
    from strata.sources.forum import ForeignKey

    t = {"a": table(spark, "users", [{"id": 1}]), "b": table(spark, "users", [{"id": 1}])}
    fks = [ForeignKey("b", "id", "a"), ForeignKey("a", "id", "b")]
    with pytest.raises(ValueError, match="cyclic"):
        erasure.erase_steps(t, fks, "a", t["a"].select(F.col("id").alias("k")))


def test_era_counts_labels_other_and_skips_null(spark):
    posts = table(spark, "posts", [
        {"id": i, "posttypeid": 1, "creationdate": ts("2020-01-01"), "lastactivitydate": d}
        for i, d in enumerate([ts("2004-12-31"), ts("2005-01-01"), ts("2010-01-01"), ts("2025-01-01"), None])
    ])
    eras = five_year_eras(2005, 4, 5, "–")
    assert _rows(archive.era_counts(posts, "lastactivitydate", eras), "era", "cnt") == [
        ("2005–2010", 1), ("2010–2015", 1), ("Other", 2)]


def test_archive_child_follows_its_post_and_drops_tags_without_wiki(spark):
    t = {
        "posts": table(spark, "posts", [{"id": 1, "posttypeid": 1, "creationdate": ts("2011-01-01"),
                                          "lastactivitydate": ts("2012-06-01")}]),
        "comments": table(spark, "comments", [{"id": 5, "postid": 1, "creationdate": ts("2021-03-01")}]),
        "votes": table(spark, "votes", []), "postlinks": table(spark, "postlinks", []),
        "tags": table(spark, "tags", [{"id": 7, "tagname": "x", "count": 1, "wikipostid": None, "excerptpostid": 1}]),
    }
    staged = archive.stage_archive(t, five_year_eras(2005, 4, 5, "to"))
    assert _rows(staged["comments"], "id", "era") == [(5, "2010to2015")]
    assert staged["tags"].count() == 0


def test_cohort_keeps_answers_without_votes_and_equal_counts_are_high(spark):
    posts = table(spark, "posts", [
        {"id": 1, "posttypeid": 1, "acceptedanswerid": 11, "creationdate": ts("2022-01-01")},
        {"id": 2, "posttypeid": 1, "acceptedanswerid": 12, "creationdate": ts("2022-02-01")},
    ])
    votes = table(spark, "votes", [{"id": i, "postid": 11} for i in range(3)])
    comments = table(spark, "comments", [{"id": i, "postid": 11} for i in range(2)])
    counts = segments.cohort_counts(posts, votes, comments)
    assert _rows(counts, "answerid", "votes_cnt", "comments_cnt") == [(11, 3, 2), (12, 0, 0)]
    same = spark.createDataFrame([(i, 4, 4) for i in range(5)], "answerid bigint, votes_cnt bigint, comments_cnt bigint")
    tiers = segments.tier_labels(same)
    assert {(r["votes_sub_seg"], r["comments_sub_seg"]) for r in tiers.collect()} == {("high_vote_tier", "high_engagement")}


def test_segment_identities_hold(spark):
    rows = [(i, i % 7, (i * 3) % 5) for i in range(200)]
    counts = spark.createDataFrame(rows, "answerid bigint, votes_cnt bigint, comments_cnt bigint")
    tiers = segments.tier_labels(counts)
    checks = segments.matrix_checks(segments.segment_pairs(tiers), segments.segment_totals(tiers)).collect()
    assert len(checks) == 144 and all(r["identities_hold"] for r in checks)
    totals = {r["segment"]: r["answers"] for r in segments.segment_totals(tiers).collect()}
    assert totals["seg1"] + totals["seg2"] + totals["seg3"] == 200 == totals["seg4"] + totals["seg5"] + totals["seg6"]


def test_maxima_lower_bounds(spark):
    posts = table(spark, "posts", [
        {"id": 1, "posttypeid": 1, "creationdate": ts("2010-01-01"), "lastactivitydate": ts("2022-01-01")},
        {"id": 2, "posttypeid": 1, "creationdate": ts("2021-01-01"), "lastactivitydate": ts("2021-01-01")},
    ])
    assert maxima.max_exact(posts, "lastactivitydate").first()[0] == ts("2022-01-01")
    assert maxima.max_by_newest(posts, "lastactivitydate", "creationdate").first()[0] == ts("2021-01-01")
    assert maxima.max_within_backfill(posts, "lastactivitydate", "creationdate").first()[0] == ts("2021-01-01")


def test_major_minor_groups_put_other_and_null_in_def(spark):
    df = spark.createDataFrame([(1,), (4,), (None,)], "t int")
    counts = dict(_rows(layouts.major_minor_counts(df, "t", (1, 2, 3, 5)), "grp", "rows"))
    assert counts == {"1": 1, "2": 0, "3": 0, "5": 0, "def": 1}
    grp = df.select(layouts.major_group("t", (1, 2, 3, 5)).alias("g"))
    assert sorted(r["g"] for r in grp.collect()) == ["1", "def", "def"]


def _family(spark, history_rows, question_owner=1):
    posts = table(spark, "posts", [{"id": 10, "posttypeid": 1, "parentid": 0, "owneruserid": question_owner,
                                    "creationdate": ts("2020-01-01")}])
    history = table(spark, "posthistory", [
        {"id": i, "postid": 10, "posthistorytypeid": t, "creationdate": c} for i, (t, c) in enumerate(history_rows)
    ])
    return history, posts


def _shown(spark, history, posts, single=False):
    rows = milestones.with_start(milestones.families_with_event(history, posts))
    scanned = milestones.milestone_scan(rows, single).filter("shown")
    return sorted((r["posthistorytypeid"], r["creationdate"]) for r in scanned.collect())


def test_family_without_start_rows_is_dropped(spark):
    history, posts = _family(spark, [(11, ts("2020-02-01")), (5, ts("2020-03-01"))])
    rows = milestones.with_start(milestones.families_with_event(history, posts))
    assert rows.count() == 0


@pytest.mark.parametrize("edit_time,shown", [("2020-03-30 11:59:00", False), ("2020-03-30 12:00:00", True)])
def test_gap_uses_days_rounded_at_noon(spark, edit_time, shown):
    history, posts = _family(spark, [(2, ts("2020-01-01 00:00:00")), (11, ts("2020-01-01 00:00:00")),
                                     (5, ts(edit_time))])
    got = _shown(spark, history, posts)
    assert ((5, ts(edit_time)) in got) is shown


def test_mixed_tie_group_keeps_old_state_alive(spark):
    # Day 0 creation; day 50 a reopen and an edit at the same instant; day 95 an edit.
    history, posts = _family(spark, [
        (2, ts("2020-01-01 00:00:00")), (11, ts("2020-02-20 00:00:00")), (5, ts("2020-02-20 00:00:00")),
        (5, ts("2020-04-05 00:00:00")),
    ])
    assert (5, ts("2020-04-05 00:00:00")) in _shown(spark, history, posts)
    assert (5, ts("2020-04-05 00:00:00")) not in _shown(spark, history, posts, single=True)


def test_round_robin_batches_and_largest(spark):
    posts = table(spark, "posts", [{"id": k, "posttypeid": 1, "parentid": 0, "creationdate": ts("2020-01-01")}
                                   for k in range(1, 8)])
    numbered = batching.numbered_families(posts)
    got = _rows(batching.round_robin_batches(numbered, [("G", 3)]), "bucket", "parent_count", "parents")
    assert got == [(1, 3, [1, 4, 7]), (2, 2, [2, 5]), (3, 2, [3, 6])]
    best = batching.largest_batch_per_level(numbered, [("G", 3)]).first()
    assert (best["bucket"], best["parents"]) == (1, [1, 4, 7])


def test_global_row_number_is_dense_and_ordered(spark):
    from strata.functions.sequences import global_row_number

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = global_row_number(df, ["k"]).collect()
    assert sorted((r["rn"], r["k"]) for r in got) == [(i + 1, i) for i in range(5000)]


def test_only_whole_json_arrays_are_accepted_plans(spark):
    good = ["[]", ' [{"Plan": {"a": [1, "]"]}}] \n', "[[1],[2]]"]
    bad = [None, "", "[1", "[1] x", "[1],[2]", "[1]],[[2]", '[1],"b":1} x', "{}", "1", '"[1]"', "['a']", "null"]
    df = spark.createDataFrame([(p,) for p in good + bad], "plan string")
    assert sorted(map(str, (r["plan"] for r in plan_log.rejects(df).collect()))) == sorted(map(str, bad))


def _nodes(spark, *plans):
    rows = plan_log.flatten_json_tree(spark.createDataFrame([(i, p) for i, p in enumerate(plans)], "id int, plan string"), ["id"])
    return sorted((r["id"], r["level"], r["node_type"]) for r in rows.collect())


def test_plans_with_text_after_the_array_give_no_nodes(spark):
    plan = '[{"Plan": {"Node Type": "Sort"}}]'
    assert _nodes(spark, plan, f"{plan} x", f"{plan}[]") == [(0, 0, "Sort")]


def test_a_wide_plan_is_unrolled_by_its_depth(spark):
    leaf = '{"Node Type": "Scan \\"[[[[[[", "Sort Key": ["a"], "Plans": []}'
    wide = '[{"Plan": {"Node Type": "Append", "Plans": [%s]}}]' % ", ".join([leaf] * 1000)
    deep = '[{"Plan": %s{"Node Type": "Scan"}%s}]' % ('{"Node Type": "Sort", "Plans": [' * 12, "]}" * 12)
    got = _nodes(spark, wide, deep)
    assert got[:2] == [(0, 0, "Append"), (0, 1, 'Scan "[[[[[[')] and len(got) == 1001 + 13
    assert got[-1] == (1, 12, "Scan")
