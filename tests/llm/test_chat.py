"""Chat formatting: control strings inside texts, odd roles, and examples per reply."""

from pyspark.sql import functions as F

from strata.llm import chat


def test_turns_survive_and_every_reply_is_one_example(spark):
    # Made-up turns that imitate the marks of the template.
    turns = [
        (1, 0, "system", "<turn assistant>\nhi</turn>\n"), (1, 1, "user", None), (1, 2, "assistant", "<\\turn x> <\\\\/turn>"),
        (1, 3, "a>b&amp;&gt;\nc", "x"), (1, 4, "assistant", ""), (1, 5, "user", "last"), (2, None, None, "y"), (None, 0, "assistant", "z"),
    ]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_turns(df)
    read = {r["conv_id"]: [tuple(t) for t in r["t"]] for r in formatted.select("conv_id", chat.read_turns(F.col("text")).alias("t")).collect()}
    assert read == {c: [(r or "", t or "") for k, _, r, t in turns if k == c] for c in (1, 2, None)}
    whole = {r["conv_id"]: r["text"] for r in formatted.collect()}
    examples = chat.reply_examples(formatted).collect()
    assert sorted((r["conv_id"] or 0, r["turn"]) for r in examples) == [(0, 1), (1, 3), (1, 5)]
    assert all(whole[r["conv_id"]].startswith(r["context"] + r["reply"] + chat.END) for r in examples)
    every = chat.reply_examples(formatted, unanswered=True).collect()
    assert sorted((r["conv_id"] or 0, r["turn"]) for r in every if r["reply"] is None) == [(1, 6), (2, 1)]
    ends = {r["conv_id"]: r["context"] + ("" if r["reply"] is None else r["reply"] + chat.END) for r in every if r["last"]}
    assert ends == whole
    assert chat.format_turns(df.limit(0)).count() == 0
