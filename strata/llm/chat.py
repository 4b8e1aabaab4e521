"""Chat transcripts as training text, one example per assistant turn.

A turn is written as ``<turn ROLE>``, a line feed, its text, ``</turn>`` and a line feed. A
control string inside a text gets one more backslash after its ``<`` and loses it when the text
is read back, so only real marks look like marks and every text survives unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import written

END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def _role_mark(role: Column) -> Column:
    name = F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))
    return F.concat(F.lit("<turn "), name, F.lit(">\n"))


def format_turns(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row (``conv_id``, ``text``) per conversation from rows of ``turn``, ``role`` and ``text``.

    Turns are ordered by number, a missing number first, ties by role and text; repeated rows
    stay. A null role or text is empty. Rows without a conversation id form one conversation.
    Other columns are ignored; an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    row = F.struct("turn", role.alias("role"), text.alias("text"))
    return (
        turns.select(F.col(conv_col).alias("conv_id"), row.alias("turn"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            F.array_join(
                F.transform("turns", lambda t: F.concat(_role_mark(t["role"]), escape(t["text"]), F.lit(END))), ""
            ).alias("text"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""

    def read(part: Column) -> Column:
        mark = F.instr(part, ">\n")
        role = F.substring(part, F.lit(7), mark - 7)
        role = F.replace(F.replace(role, F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))
        return F.struct(role.alias("role"), unescape(F.substring(part, mark + 2, F.length(part))).alias("text"))

    parts = F.split(text, END)
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), read)


def reply_examples(formatted: DataFrame, role: str = "assistant", unanswered: bool = False) -> DataFrame:
    """One training example per turn of ``role`` in the conversations of :func:`format_turns`.

    Returns ``conv_id``, ``turn`` (its place, from 1), ``context`` (all turns before it and its
    own opening mark), ``reply``, its escaped text, and ``last``, whether the conversation ends
    there. Only the reply is trainable; what follows it is the closing mark. With ``unanswered``,
    a conversation that ends in another role's turn also comes whole, as a context whose reply is
    null, so that the examples hold every turn.
    """
    mark = f"<turn {role}>\n"
    parts = F.split("text", END)
    # Behind the last closing mark comes an empty part.
    last = F.col("at") == F.size("parts") - 2
    answer = F.col("part").startswith(mark)
    turns = formatted.select("conv_id", parts.alias("parts"), F.posexplode(parts).alias("at", "part"))
    joined = lambda count: F.array_join(F.transform(F.slice("parts", F.lit(1), count), lambda p: F.concat(p, F.lit(END))), "")
    return turns.filter(answer | last if unanswered else answer).select(
        "conv_id",
        (F.col("at") + 1).alias("turn"),
        F.when(answer, F.concat(joined(F.col("at")), F.lit(mark))).otherwise(joined(F.col("at") + 1)).alias("context"),
        F.when(answer, F.substring("part", len(mark) + 1, 2**31 - 1)).alias("reply"),
        last.alias("last"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Writes the training examples of all conversations and tells what they hold, read back from them.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per
    turn), ``loss_chars`` and ``loss_sha256`` (of the trainable text of all its examples, in
    order) and ``formatted_chars``.
    """
    examples = written(reply_examples(format_turns(turns), unanswered=True), "chat-examples")
    text = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    whole = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    facts = examples.filter("last").select("conv_id", text.alias("text")).withColumn("read", read_turns(F.col("text"))).select(
        F.col("conv_id").alias("id"),
        F.size("read").cast("bigint").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    reply = F.struct("turn", F.coalesce(unescape(F.col("reply")), F.lit("")).alias("reply"))
    replies = examples.groupBy("conv_id").agg(F.array_sort(F.collect_list(reply)).alias("replies"))
    trained = F.array_join("replies.reply", "")
    return facts.join(replies, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        F.col("id").alias("conv_id"), "n_turns", "turns_sha256",
        F.length(trained).cast("bigint").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars",
    )
