"""Keys of several columns, owners, and the archive after an erasure (inputs made up for the tests)."""

from pyspark.sql import functions as F

from builders import table, ts
from strata.functions.columns import five_year_eras
from strata.operators import archive, erasure, integrity
from strata.session import new_database
from strata.sources import ForeignKey

ERAS = five_year_eras(2005, 4, 5, "to")
EARLY, LATE = ts("2011-05-01"), ts("2021-05-01")


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def _forum(spark):
    post = {"posttypeid": 1, "creationdate": EARLY}
    return {
        "users": table(spark, "users", [{"id": 1}, {"id": 2}]),
        "posts": table(spark, "posts", [
            {"id": 10, "owneruserid": 1, "lastactivitydate": EARLY, **post},
            {"id": 11, "owneruserid": 2, "lastactivitydate": EARLY, **post},
            {"id": 12, "owneruserid": 2, "lastactivitydate": LATE, **post},
        ]),
        "comments": table(spark, "comments", [{"id": 20, "postid": 10, "userid": 2}, {"id": 21, "postid": 12, "userid": 2}]),
        "votes": table(spark, "votes", [{"id": 30, "postid": 11, "userid": 1}, {"id": 31, "postid": 12}]),
        "badges": table(spark, "badges", [{"id": 40, "userid": 2}]),
        "postlinks": table(spark, "postlinks", []),
        "tags": table(spark, "tags", []),
    }


def test_erasing_from_the_archive_rewrites_only_eras_that_lose_rows(spark):
    database = new_database(spark, "test_archive")
    stored = archive.write_archive(spark, _forum(spark), ERAS, database)
    late_files = stored["votes"].filter("era = '2020to2025'").select(F.input_file_name()).distinct().collect()
    ids = spark.createDataFrame([(1,)], "id bigint")
    touched = archive.erase_from_archive(spark, database, stored, erasure.erase_steps(stored, archive.ARCHIVE_FKS, "users", ids))
    assert touched == {"badges": [], "comments": ["2010to2015"], "postlinks": [], "posts": ["2010to2015"], "tags": [],
                       "users": ["all"], "votes": ["2010to2015"]}
    left = archive.read_archive(spark, database, list(stored))
    assert {t: _ids(df) for t, df in left.items()} == {
        "users": [2], "posts": [11, 12], "comments": [21], "votes": [31], "badges": [40], "postlinks": [], "tags": []}
    assert left["votes"].filter("era = '2020to2025'").select(F.input_file_name()).distinct().collect() == late_files
    again = archive.erase_from_archive(spark, database, left, erasure.erase_steps(left, archive.ARCHIVE_FKS, "users", ids))
    assert not any(again.values())


def test_dropping_an_era_leaves_the_others(spark):
    database = new_database(spark, "test_archive")
    stored = archive.write_archive(spark, _forum(spark), ERAS, database)
    archive.drop_era(spark, database, "2010to2015")
    left = archive.read_archive(spark, database, list(stored))
    assert (_ids(left["posts"]), _ids(left["comments"]), _ids(left["votes"])) == ([12], [21], [31])


def test_composite_keys_need_every_part(spark):
    parents = spark.createDataFrame([(1, "a", 7), (1, "b", 8), (2, None, 7)], "x int, y string, owner int")
    children = spark.createDataFrame([(0, 1, "a"), (1, 1, "b"), (2, 1, None), (3, 2, None), (4, 2, "a")], "id int, px int, py string")
    tables = {"top": spark.createDataFrame([(7,), (8,)], "id int"), "parents": parents, "children": children}
    keys = [ForeignKey("parents", "owner", "top"), ForeignKey("children", ("px", "py"), "parents", ("x", "y"))]
    steps = erasure.erase_steps(tables, keys, "top", spark.createDataFrame([(7,)], "id int"))
    assert steps[0].path == "children.px+py>parents.owner>top.id"
    assert _ids(erasure.survivors(tables, steps)["children"]) == [1, 2, 3, 4]


def test_rows_of_other_owners_stay_and_are_not_followed(spark):
    tables = {
        "users": spark.createDataFrame([(1,), (2,)], "id int"),
        "posts": spark.createDataFrame([(10, 1), (11, 2)], "id int, owner int"),
        "edits": spark.createDataFrame([(20, 10, 1), (21, 10, 2), (22, 10, None), (23, 11, 1)], "id int, post int, by int"),
        "marks": spark.createDataFrame([(30, 20), (31, 21)], "id int, edit int"),
    }
    keys = [ForeignKey("posts", "owner", "users"), ForeignKey("edits", "post", "posts"), ForeignKey("edits", "by", "users"),
            ForeignKey("marks", "edit", "edits")]
    steps = erasure.erase_steps(tables, keys, "users", spark.createDataFrame([(1,)], "id int"), owners={"edits": "by"})
    kept = erasure.survivors(tables, steps)
    assert (_ids(kept["posts"]), _ids(kept["edits"]), _ids(kept["marks"])) == ([11], [21, 22], [31])
    orphans = {r["table_name"]: r["rows_orphaned"] for r in erasure.orphaned_rows(kept, steps).collect()}
    assert orphans == {"users": 0, "posts": 0, "edits": 2, "marks": 0}


def test_composite_key_violations(spark):
    rows = [(1, "a", 0), (1, "a", 0), (1, "b", 0), (2, None, 0), (3, "c", 0), (3, "c", 1), (None, None, 5), (None, None, 5)]
    found = integrity.composite_key_violations(spark.createDataFrame(rows, "x int, y string, z int"), ["x", "y"])
    assert {tuple(r) for r in found.collect()} == {(1, "a", 0, 2, 1), (2, None, 1, 1, 1), (3, "c", 0, 2, 2), (None, None, 2, 2, 1)}
