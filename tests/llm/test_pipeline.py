"""The corpus pipeline over odd documents, stage by stage."""

import os

import corpus_pipeline
import plain


def test_stages(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    docs = docs.unionByName(docs.limit(40))  # repeated rows
    columns, texts = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, ""), "stage")
        seen.append([r.asDict() for r in docs.collect()])
        assert name == "tokens" or docs.columns == columns
    good, distinct, clean, mixed, tokens = seen
    for r in good:
        words, _, _, _, repeated = plain.statistics(r["text"])
        assert words >= 50 and 2 * repeated <= words
    groups = plain.simhash_components({r["doc_id"]: r["text"] for r in good}.items())
    assert sorted(r["doc_id"] for r in distinct) == sorted({component for _, _, component in groups})
    assert sorted(r["doc_id"] for r in clean) == sorted(r["doc_id"] for r in distinct)
    assert all(plain.personal_data(r["text"])[:4] == (0, 0, 0, 0) for r in clean)
    assert {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in clean}
    assert sorted(r["doc_id"] for r in tokens) == sorted(r["doc_id"] for r in mixed) and all(r["token_ids"] for r in tokens)
    assert any(texts[r["doc_id"]] != r["text"] for r in clean)


def test_good_documents_are_not_shuffled(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "en", "a", 9), (1, text, "en", "b", 9), (None, text, None, None, None), (2, "too short", "en", "a", 9), (3, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the rejected ones were many
    try:
        good = corpus_pipeline.keep_good(spark, docs, "")
        assert "SortMergeJoin" not in good._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, good.collect()), key=repr) == sorted(rows[:3], key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_empty(spark):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
