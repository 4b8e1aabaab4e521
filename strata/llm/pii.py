"""Personal data in text: fixed formats, and identifiers learned from the words before them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their format. They
are the seeds of a bootstrap over all tokens with a digit, such as account numbers, user names and
access keys: the two words before a token suggest what it is, so words that introduce known
tokens almost always become a pattern, the pattern's other tokens become known, and these in
turn support further patterns. Tokens found so have the kind ``id``.

Everything runs as DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import written

KINDS = ("email", "ip", "card", "phone")

# The patterns may only start where a run of their characters starts (or where the last match
# ended) and never step back, which keeps them linear on very long runs.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Numbers of 7 to 19 digits in any grouping.
_NUMBER = r"[0-9](?<![0-9A-Za-z+._/-][0-9])(?:[ .()/-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z])"
#: Letters and digits with single joints, at least one digit among them.
_CHAR = r"[\p{L}0-9_]"
_TOKEN = rf"(?<!{_CHAR})(?<!{_CHAR}[.+-])(?=(?:[\p{{L}}_]++[.+-])*+[\p{{L}}_]*+[0-9]){_CHAR}++(?:[.+-]{_CHAR}++)*+"
#: What the bootstrap looks at. Fixed formats come first, so that none is taken apart.
_INSTANCE = f"{_EMAIL}|{_PHONE}|{_NUMBER}|{_TOKEN}"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

_SPAN = "struct<start: int, end: int, value: string, before: string>"
#: Spans of a text that are handled together, and of these again.
_BLOCKS = (4096, 64)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda i: F.slice(items, i, F.lit(size)))


def _scan(items: Column, begin: Column, kind: str, step: Callable, context: Column, narrow: Callable = lambda c, state, items: c) -> Column:
    """Folds ``items``, collecting what each adds: a struct of the last ``state`` and of ``out``.

    ``step`` maps the state, an item and the context to the next state and an array of ``kind``.
    Adding to a list copies it, so lists are made for one block of items at a time; that keeps the
    work about in proportion to their number. ``narrow`` cuts the context down to a block.
    """
    pair = lambda state, out: F.struct(state.alias("state"), out.alias("out"))

    def fold(items: Column, state: Column, context: Column, sizes: tuple[int, ...]) -> Column:
        def add(acc: Column, x: Column) -> Column:
            after, out = step(acc["state"], x, context)
            return pair(after, F.concat(acc["out"], out))

        def block(acc: Column, part: Column) -> Column:
            inner = _let(narrow(context, acc["state"], part), lambda c: fold(part, acc["state"], c, sizes[1:]))
            return _let(inner, lambda f: pair(f["state"], F.concat(acc["out"], F.array(f["out"]))))

        if not sizes:
            return F.aggregate(items, pair(state, F.array().cast(f"array<{kind}>")), add)
        blocks = F.aggregate(_blocks(items, sizes[0]), pair(state, F.array().cast(f"array<array<{kind}>>")), block)
        return _let(blocks, lambda x: pair(x["state"], F.flatten(x["out"])))

    return _let(items, lambda all_: fold(all_, begin, context, _BLOCKS))


def _find(text: Column, pattern: str, keep=None) -> Column:
    """Matches with their code point positions and the text before them, where 0 stands for each earlier match."""
    none = F.array().cast(f"array<{_SPAN}>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda g, m: F.struct(g.alias("gap"), m.alias("value")))

    def step(state: Column, x: Column, _: Column) -> tuple[Column, Column]:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["value"]), F.lit(0))
        wanted = x["value"].isNotNull() if keep is None else x["value"].isNotNull() & keep(x["value"])
        before = F.right(F.concat(state["tail"], F.right(x["gap"], F.lit(60))), F.lit(60))
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(before, F.lit(" 0 ")).alias("tail")), F.when(wanted, F.array(span)).otherwise(none)

    spans = _scan(steps, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail")), _SPAN, step, F.lit(0))["out"]
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def fixed_formats(text: Column) -> dict[str, Column]:
    """Spans of each fixed format, leftmost and not overlapping within a kind."""
    none = F.array().cast(f"array<{_SPAN}>")
    return {
        "email": F.when(F.contains(text, F.lit("@")), _find(text, _EMAIL)).otherwise(none),
        "ip": _find(text, _IP, lambda v: F.regexp_like(v, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$"))),
        "card": _find(text, _CARD, lambda v: F.call_function("luhn_check", _digits(v))),
        "phone": F.when(F.contains(text, F.lit("+")), _find(text, _PHONE, lambda v: F.length(_digits(v)).between(9, 15))).otherwise(none),
    }


def _with_fixed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = {f"__{k}": v for k, v in fixed_formats(text).items()}
    return docs.withColumns({"__key": F.xxhash64(F.col(id_col), text), **spans})


def _instances(spotted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every token with a digit and every e-mail address, the two words before it, and whether a fixed format covers it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    meet = lambda a, start, end: (a["start"] < end) & (start < a["end"])
    fixed = F.concat(*(F.transform(f"__{k}", lambda s: F.struct(s["start"], s["end"])) for k in KINDS))

    def near(fixed: Column, _: Column, tokens: Column) -> Column:
        return F.filter(fixed, lambda s: meet(s, F.get(tokens, F.lit(0))["start"], F.element_at(tokens, -1)["end"]))

    def tag(state: Column, n: Column, fixed: Column) -> tuple[Column, Column]:
        known = F.exists(fixed, lambda s: meet(s, n["start"], n["end"]))
        return state, F.array(F.struct(n["start"], n["end"], n["value"], n["before"], known.alias("known")))

    spotted = spotted.withColumns({"__fixed": fixed, "__tokens": _find(text, _INSTANCE)}).filter(F.size("__tokens") > 0)
    tagged = _scan(F.col("__tokens"), F.lit(0), f"{_SPAN[:-1]}, known: boolean>", tag, F.col("__fixed"), near)["out"]
    words = F.regexp_extract_all(F.lower("n.before"), F.lit(r"\p{L}+|0"), F.lit(0))
    return spotted.select(F.col(id_col).alias("id"), "__key", F.explode(tagged).alias("n")).select(
        "id", "__key", "n.start", "n.end", "n.known",
        F.lower(F.regexp_replace("n.value", r"[^\p{L}0-9@]", "")).alias("value"), F.array_join(F.slice(F.concat(F.array(F.lit(""), F.lit("")), words), -2, 2), " ").alias("words"),
    )


def learn_patterns(tokens: DataFrame, rounds: int = 3, min_seeds: int = 5, min_share: float = 0.8) -> DataFrame:
    """Words (``words``) that introduce personal tokens.

    ``tokens`` has ``words``, ``value`` and ``known``. A pattern is trusted if at least
    ``min_seeds`` different known tokens follow it and they are at least ``min_share`` of all
    different tokens that do. After each round, tokens that follow a trusted pattern are known.
    """
    count = tokens.count()
    graph = written(
        tokens.filter("trim(words) != ''").groupBy("words", "value").agg(F.max("known").alias("known")), "pii-graph", count
    )
    known = graph.groupBy("value").agg(F.max("known").alias("known"))
    for _ in range(rounds):
        linked = graph.select("words", "value").join(known, "value")
        scores = linked.groupBy("words").agg(F.count_if("known").alias("seeds"), F.count(F.lit(1)).alias("all"))
        trusted = written(
            scores.filter((F.col("seeds") >= min_seeds) & (F.col("seeds") >= min_share * F.col("all"))).select("words"),
            "pii-patterns",
            count,
        )
        reached = linked.join(trusted.withColumn("hit", F.lit(True)), "words", "left")
        known = written(
            reached.groupBy("value").agg(F.max(F.col("known") | F.coalesce("hit", F.lit(False))).alias("known")), "pii-known", count
        )
    return trusted


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds the spans of personal data in whole texts.

    Returns the columns of ``docs`` and ``__email``, ``__ip``, ``__card``, ``__phone`` and
    ``__id``: arrays of spans with ``start`` and ``end`` in code points, the end exclusive. A null
    text has no spans; repeated rows stay, also without an id; an empty table gives an empty
    result. Columns of ``docs`` with these names are replaced.
    """
    spotted = _with_fixed(docs, id_col, text_col)
    tokens = written(_instances(spotted, id_col, text_col), "pii-tokens")
    fresh = tokens.filter(~F.col("known")).join(learn_patterns(tokens), "words", "left_semi")
    found = fresh.groupBy(F.col("__key").alias("__found")).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("__id"))
    found = written(found, "pii-found", tokens.count())
    none = F.array().cast("array<struct<start: int, end: int>>")
    return spotted.drop("__id").join(found, F.col("__key") == F.col("__found"), "left").select(
        *docs.columns, *(f"__{k}" for k in KINDS), F.coalesce("__id", none).alias("__id")
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap get one mark, that of the first. Edge cases are those of
    :func:`find_personal_data`.
    """

    def marked(kind: str) -> Column:
        return F.transform(f"__{kind}", lambda s: F.struct(s["start"], s["end"], F.lit(f"[{kind.upper()}]").alias("mark")))

    spans = F.array_sort(F.concat(*map(marked, (*KINDS, "id"))))
    text = F.col(text_col)

    def piece(whole: Column, at: Column, spans: Column) -> Column:
        """The part of a piece of text that a block of spans lies in, and where it starts."""
        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.struct(at.alias("start"), F.substring(whole["text"], at - whole["start"] + 1, F.greatest(end - at, F.lit(0))).alias("text"))

    def step(at: Column, s: Column, piece: Column) -> tuple[Column, Column]:
        kept = F.concat(F.substring(piece["text"], at - piece["start"] + 1, s["start"] - at), s["mark"])
        return F.greatest(at, s["end"]), F.when(s["start"] < at, F.array().cast("array<string>")).otherwise(F.array(kept))

    cleaned = _let(
        _scan(spans, F.lit(0), "string", step, F.struct(F.lit(0).alias("start"), text.alias("text")), piece),
        lambda x: F.concat(F.array_join(x["out"], ""), F.substring(text, x["state"] + 1, F.length(text))),
    )
    found = find_personal_data(docs, id_col, text_col)
    return found.withColumn(text_col, F.when(F.size(spans) > 0, cleaned).otherwise(text)).select(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Number of spans per kind and digests of their positions, per document."""

    def listed(kind: str) -> Column:
        return F.transform(f"__{kind}", lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    base = F.concat(*map(listed, KINDS))
    return find_personal_data(docs).select(
        "doc_id",
        *(F.size(f"__{k}").cast("bigint").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed("id")), ",").alias("spans"),
    )
