"""License scan: short phrases, and license templates with optional and replaceable wording."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, to its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: License wording in template markup: <<beginOptional>> ... <<endOptional>> may be missing, and
#: <<var;N>> stands for up to N words of any wording, <<number>> for one word of digits, and one of
#: the wordings in <<beginChoice>> ... <<or>> ... <<endChoice>> must stand there. All other words
#: must match exactly.
_NC = "<<beginChoice>>NonCommercial<<or>>Non-Commercial<<endChoice>>"
_SA = "<<beginChoice>>ShareAlike<<or>>Share Alike<<endChoice>>"
_ND = """<<beginChoice>>NoDerivatives<<or>>NoDerivs<<or>>No Derivatives<<or>>No Derivs<<or>>
    No Derivative Works<<endChoice>>"""


def _creative_commons(*terms: str) -> str:
    """A notice with exactly these terms. Free wording only follows a version, so it can't hide a term."""
    return f"""
        This work is licensed under a Creative Commons Attribution {" ".join(terms)}
        <<beginOptional>><<number>>.<<number>> <<var;5>><<endOptional>> License"""


TEMPLATES = {
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall
        be included in all copies or substantial portions of the Software.""",
    "isc": """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software
        for any purpose with or without fee is hereby granted, provided that the above copyright notice
        and this permission notice appear in all copies.""",
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<var;3>> Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.
        <<var;3>> Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    "apache-2": """
        Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License")<<endOptional>>""",
    "gpl": """
        This program is free software<<var;2>> you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation""",
    "mpl-2": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "cc-by": _creative_commons(),
    "cc-by-nc": _creative_commons(_NC),
    "cc-by-sa": _creative_commons(_SA),
    "cc-by-nd": _creative_commons(_ND),
    "cc-by-nc-sa": _creative_commons(_NC, _SA),
    "cc-by-nc-nd": _creative_commons(_NC, _ND),
}
_MARKUP = regex.compile(r"<<(beginOptional|endOptional|beginChoice|or|endChoice|number|var;\d+)>>")
#: Expected words that no text has: one for any number, one that nothing matches.
_DIGITS, _NOTHING = b"#", b""

#: Bytes of words, A-Z as a-z; every other byte as a space.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)


def words(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_WORDS).split()


class TokenAutomaton:
    """Accepts runs of words that match a template.

    States are places in the template. A word leads to the next place if it is the one expected;
    an optional region may be passed over whole; a replaceable region takes any words up to its
    limit; a choice is left after one of its wordings.
    """

    def __init__(self, template: str):
        self._expect: list[bytes | None] = []  # None: any word
        self._skip: dict[int, list[int]] = {}  # places that a place reaches without a word
        opened: list[int] = []
        left: list[int] = []  # ends of the wordings of a choice
        self._longest_run: list[bytes] = []
        run: list[bytes] = []
        for i, part in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                found = words(part)
                self._expect += found
                if not opened:
                    run += found
                    self._longest_run = max(self._longest_run, run, key=len)
                continue
            run = []
            if part in ("beginOptional", "beginChoice"):
                opened.append(len(self._expect))
            elif part == "endOptional":
                self._skip.setdefault(opened.pop(), []).append(len(self._expect))
            elif part == "or":
                left.append(len(self._expect))
                self._expect.append(_NOTHING)
                self._skip.setdefault(opened[-1], []).append(len(self._expect))
            elif part == "endChoice":
                opened.pop()
                while left:
                    self._skip.setdefault(left.pop(), []).append(len(self._expect))
            elif part == "number":
                self._expect.append(_DIGITS)
            else:
                start, count = len(self._expect), int(part.split(";")[1])
                self._expect += [None] * count
                for place in range(start, start + count):
                    self._skip.setdefault(place, []).append(start + count)
        self.needs = b" " + b" ".join(self._longest_run) + b" "

    def _reach(self, places: set[int]) -> set[int]:
        todo = list(places)
        while todo:
            for place in self._skip.get(todo.pop(), ()):
                if place not in places:
                    places.add(place)
                    todo.append(place)
        return places

    def match(self, text: list[bytes], start: int) -> int | None:
        """End of the longest match that begins at ``start``, or None."""
        places, end = self._reach({0}), None
        for at in range(start, len(text) + 1):
            if len(self._expect) in places:
                end = at
            if at == len(text) or not places:
                break
            fitting = (None, text[at], _DIGITS) if text[at].isdigit() else (None, text[at])
            places = self._reach({p + 1 for p in places if p < len(self._expect) and self._expect[p] in fitting})
        return end

    def find(self, text: list[bytes]) -> list[tuple[int, int]]:
        """Matches that begin with the template's first word, leftmost and not overlapping."""
        out, last = [], 0
        for at in (i for i, word in enumerate(text) if word == self._expect[0]):
            if at >= last and (end := self.match(text, at)) is not None:
                out.append((at, end))
                last = end
        return out


@lru_cache(maxsize=1)
def _automata() -> dict[str, TokenAutomaton]:
    return {label: TokenAutomaton(template) for label, template in TEMPLATES.items()}


def scan_text(text: str | None) -> dict:
    """All places where a text names or quotes a license; see :func:`scan_licenses`."""
    found = words(text)
    joined = b" " + b" ".join(found) + b" "
    spans: list[tuple[int, int, str, str]] = []
    for phrase, label in PHRASES.items():
        needle, n = b" " + phrase.encode() + b" ", phrase.count(" ") + 1
        at, seen, word = joined.find(needle), 0, 0
        while at >= 0:
            word, seen = word + joined.count(b" ", seen, at), at
            spans.append((word, word + n, label, "phrase"))
            at = joined.find(needle, at + 1)
    for label, automaton in _automata().items():
        if automaton.needs in joined:
            spans += [(a, b, label, "template") for a, b in automaton.find(found)]
    covered, end = 0, 0
    for a, b, *_ in sorted(spans):
        covered, end = covered + max(0, b - max(a, end)), max(end, b)
    return {
        "n_words": len(found),
        "matches": [dict(zip(("first", "end", "label", "kind"), s)) for s in sorted(spans)],
        "score": covered / len(found) if found else 0.0,
    }


_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("matches", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("kind", pa.string())]))),
    ("score", pa.float64()),
])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and quoted license texts of every document.

    Returns ``id``, ``n_words``, ``matches`` (place of the first word, end, label, and whether a
    phrase or a template matched; by place) and ``score``, the share of the words that matches
    cover. Null, empty and word-free texts have no matches and score zero. Whole texts are
    scanned; repeated rows stay, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scanned = pa.array([scan_text(t.as_py()) for t in batch.column(1)], _RESULT)
            yield pa.RecordBatch.from_arrays([batch.column(0), *scanned.flatten()], ["id", "n_words", "matches", "score"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    match = "struct<first: bigint, end: bigint, label: string, kind: string>"
    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, n_words bigint, matches array<{match}>, score double")


def _labels(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """Labels and phrase places per document, from the matches of :func:`scan_licenses`."""
    phrases = F.filter("matches", lambda m: m["kind"] == "phrase")
    return scan_licenses(docs).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(F.transform(phrases, lambda m: m["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda m: m["first"])).alias("last_word"),
        _labels(phrases).alias("base_labels"),
        _labels(F.col("matches")).alias("labels"),
        "score",
        "matches",
    )
