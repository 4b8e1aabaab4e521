"""Every operator against a plain version, over small and odd tables and rows made for the test."""

import base64
import hashlib
import math
import os
import random
import time

import plain
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import bpe, jobs, licenses, mixing, pii, quality, simhash, substrings, vectors, warc

DOCS = "doc_id bigint, text string, source string, lang string, extra int"


def given(table, scale):
    return pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{table}.parquet")).to_pylist()


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up():
    """Invented texts: empty, white space, very long runs, repeats inside and across documents."""
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh é", k=6)).strip() or "x" for _ in range(n))
    shared, long = prose(90), prose(400)
    edited = long.split()
    edited[200] = "changed"
    texts = [
        None, "", " \n\t ", "one two", "a" * 3000, "ab" * 900, shared + prose(30), prose(40) + shared, prose(200) + shared + shared,
        long, " ".join(edited), long.upper(), long, prose(500), "x " * 1500, "+1 " * 300, "1" * 5000, "a." * 2000 + "@b.c",
    ]
    return [(i, t, None if i % 5 == 0 else f"s{i % 3}", ["en", None][i % 2], i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module", params=["made up", "odd", "empty"])
def docs(request, spark):
    if request.param == "odd":
        return [(r["doc_id"], r["text"], r["source"], r["lang"], 0) for r in given("documents", "odd")[:300]]
    return made_up() if request.param == "made up" else []


def test_simhash(spark, docs):
    found = simhash.near_duplicates(spark.createDataFrame(docs, DOCS))
    got = {(r["id"], f"{r['print'] % 2**64:016x}", r["component"]) for r in found.collect()}
    assert got == plain.simhash_components([d[:2] for d in docs])


def test_simhash_links_chains_of_close_prints(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(12):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(p)
    signed = lambda p: p - 2**64 if p >= 2**63 else p
    links = simhash.close_links(spark.createDataFrame([(signed(p),) for p in prints], "print bigint")).collect()
    plain_links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4]
    unsigned = [(r["src"] % 2**64, r["dst"] % 2**64) for r in links]
    assert plain.components(prints, unsigned) == plain.components(prints, plain_links)


def test_repeated_substrings(spark, docs):
    got = substrings.repeats_report(spark.createDataFrame(docs, DOCS))
    assert rows(got) == sorted(plain.without_repeats([d[:2] for d in docs]), key=repr)


def test_license_phrases(spark, docs):
    # Made-up license lines.
    lines = ["Under the MIT License, cc-by-nc cc by nc.", "Apache License, Version 2.0", "cc by nc cc by nc"]
    data = [*docs, *((900 + i, t, None, None, 0) for i, t in enumerate(lines))]
    found = licenses.license_report(spark.createDataFrame(data, DOCS)).collect()
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert {(r["doc_id"], *(r[n] for n in names)) for r in found} == {(d[0], *plain.license_phrases(d[1])) for d in data}
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)


def test_license_templates():
    mit = " ".join(licenses.TEMPLATES["mit"].replace("<<beginOptional>>", "").replace("<<endOptional>>", "").split())
    short = mit.replace("(including the next paragraph) ", "")
    labels = lambda text: {m["label"] for m in licenses.scan_text(text)["matches"]}
    assert labels(f"Copyright X. {mit} etc.") == labels(short.upper()) == {"mit"}
    assert labels(mit.replace("free of charge", "for a fee")) == set()
    bsd = licenses.TEMPLATES["bsd"]
    assert labels(bsd.replace("<<var;3>>", "1.")) == labels(bsd.replace("<<var;3>>", "")) == {"bsd"}
    assert labels(bsd.replace("<<var;3>>", "one two three four")) == set()


@pytest.mark.parametrize("name, label", [
    ("Attribution 4.0 International", "cc-by"), ("Attribution", "cc-by"), ("Attribution 2.0 UK: England & Wales", "cc-by"),
    ("Attribution-NonCommercial 4.0 International", "cc-by-nc"), ("Attribution-Non-Commercial", "cc-by-nc"),
    ("Attribution-ShareAlike 3.0 Unported", "cc-by-sa"), ("Attribution-NoDerivatives 4.0 International", "cc-by-nd"),
    ("Attribution-Noncommercial-Share Alike 3.0 United States", "cc-by-nc-sa"),
    ("Attribution-NonCommercial-ShareAlike 4.0 International", "cc-by-nc-sa"),
    ("Attribution-Noncommercial-No Derivative Works 3.0", "cc-by-nc-nd"), ("Attribution-NonCommercial-NoDerivs 2.5", "cc-by-nc-nd"),
    ("Attribution-SomethingElse 4.0", None),
])
def test_creative_commons_terms(name, label):
    found = licenses.scan_text(f"Note: This work is licensed under a Creative Commons {name} License.")["matches"]
    assert [m["label"] for m in found] == [label] * (label is not None)


def test_personal_data(spark, docs):
    # Made-up addresses and numbers.
    lines = [
        "a@b.com_x@y.org é 1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4", "4111 1111-1111 1111 4111111111111112 41111111111111111111",
        "+49 (30) 123-456.78 +1 2 +123456789012345678 1 2 3", "x@.com a@b é@b.c --@-.-", "1.2.3. 5  6 4111  111111111111",
        "10.0.0.1 0.0.0.0 127.0.0.1 000.00.0.0256 1.2.3.000",
    ]
    data = [*docs, *((900 + i, t, None, None, 0) for i, t in enumerate(lines))]
    found = pii.personal_data_report(spark.createDataFrame(data, DOCS))
    assert rows(found.drop("spans")) == sorted(((d[0], *plain.personal_data(d[1])) for d in data), key=repr)


def test_learned_identifiers_and_redaction(spark):
    # Made-up sentences: the words before known cards also introduce a number of no fixed format.
    cards = [f"41111111111{i:04d}" for i in range(1000)]
    cards = [c + d for c in cards for d in "0123456789" if plain.luhn(c + d)][:12]
    data = [(i, f"Please charge account number {c} today", "s", "en", 0) for i, c in enumerate(cards)]
    data += [(50, "Then account number 123-4567 é and the year 1234567", "s", "en", 0), (51, None, "s", "en", 0)]
    df = spark.createDataFrame(data, DOCS)
    spans = {r["doc_id"]: r["spans"] for r in pii.personal_data_report(df).collect()}
    assert spans[50] == "id:20:28" and spans[51] == ""
    clean = {r["doc_id"]: r for r in pii.redact(df).collect()}
    assert clean[50]["text"] == "Then account number [ID] é and the year 1234567"
    assert clean[0]["text"] == "Please charge account number [CARD] today" and clean[51]["text"] is None
    assert clean[0].asDict().keys() == {"doc_id", "text", "source", "lang", "extra"}


def test_a_megabyte_of_tokens_takes_seconds(spark):
    """Made-up tokens, addresses and phone numbers. If every match copied those before it, this would take hours."""
    line = "a1 b2 10.0.0.1 x@y.zz +1 234 567 890; call 12 or k_3, "

    def seconds(times):
        data = [(1, line * times, "s", "en", 0)]
        start = time.monotonic()
        found = pii.personal_data_report(spark.createDataFrame(data, DOCS)).first()
        clean = pii.redact(spark.createDataFrame(data, DOCS)).first()["text"]
        assert (found["n_email"], found["n_ip"], found["n_phone"]) == (times,) * 3
        assert clean == line.replace("10.0.0.1", "[IP]").replace("x@y.zz", "[EMAIL]").replace("+1 234 567 890", "[PHONE]") * times
        return time.monotonic() - start

    seconds(10)
    assert seconds(20000) < 300


def test_tokens_with_letters_are_learned(spark):
    # Made-up addresses, account names and keys.
    data = [(i, f"You can reach member {name}@example.org by mail", "s", "en", 0) for i, name in enumerate("abcdefghijklmnopqrst")]
    more = ["kim_77", "DE89370400440532013000", "0f3c" * 10, "4711", "12" * 15]
    data += [(50 + i, f"In 2024 reach member {token}, or chapter x{i}.", "s", "en", 0) for i, token in enumerate(more[:4])]
    data.append((54, f"reach member {more[4]}", "s", "en", 0))
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data_report(spark.createDataFrame(data, DOCS)).collect()}
    assert [found[50 + i] for i in range(4)] == [f"id:21:{21 + len(token)}" for token in more[:4]]
    assert found[54] == "id:13:43" and found[0] == "email:21:34"


def test_quality_statistics(spark, docs):
    found = quality.assess(spark.createDataFrame(docs, DOCS)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((r["id"], *(r[n] for n in names)) for r in found) == sorted((d[0], *plain.statistics(d[1])) for d in docs)
    for r in found:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_surprise_equals_a_plain_model(spark, docs):
    data = [*docs, (901, "Tea, tea and more tea.", None, "en", 0), (902, "tee", None, "xx", 0)]
    want = plain.surprise([(d[3], d[1]) for d in data], lambda text: quality._CLASS[list((text or "").encode())].tolist())
    got = quality.assess(spark.createDataFrame(data, DOCS), id_col="doc_id").collect()
    assert sorted((r["id"], r["surprise"]) for r in got) == [(i, pytest.approx(s, abs=1e-5)) for i, s in sorted(zip((d[0] for d in data), want))]


def test_noise_is_rejected(spark):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choice(["the", "river", "runs", "north", "under", "old", "stone", "bridges"]) + str(rng.choice("  ,.")) for _ in range(90))
    data = [(i, text(), "s", "en", 0) for i in range(60)]
    data.append((99, " ".join("".join(rng.choices("qxzjkvw%&#0", k=5)) for _ in range(90)), "s", "en", 0))
    assert {r["id"] for r in quality.assess(spark.createDataFrame(data, DOCS)).collect() if not r["kept"]} == {99}


def test_bands_agree_with_labels(spark):
    labels = {r["doc_id"]: r["quality"] for r in given("labels", "sf0.01")}
    found = [r for r in jobs.document_quality(spark, folder("sf0.01")).collect() if not r["base_failed"]]
    kept = {q: [r["kept"] for r in found if labels.get(r["doc_id"]) == q] for q in (0, 1)}
    assert sum(kept[0]) <= 0.1 * len(kept[0]) and sum(kept[1]) >= 0.97 * len(kept[1])
    assert not any(r["kept"] for r in found if r["n_symbols"] > r["n_words"])


@pytest.mark.parametrize("slice_rows", [4096, 3])
def test_mix(spark, docs, monkeypatch, slice_rows):
    monkeypatch.setattr(mixing, "SLICE_ROWS", slice_rows)
    # Repeated rows, and documents without words in a source of their own.
    docs = [*docs, *docs[7:8] * 2, *((90_000 + i, " ", "blank", None, 0) for i in range(5))]
    df = spark.createDataFrame(docs, DOCS)
    words_of = F.regexp_count("text", F.lit(jobs.WORD))
    got = mixing.mixed_shares(df, words_of).collect()
    assert rows(mixing.mixed_shares(df, words_of)) == sorted(map(tuple, got), key=repr)
    size = {d[0]: len(plain.WORD.findall(d[1] or "")) for d in docs}
    names = sorted({d[2] for d in docs}, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    words = {s: sum(size[d[0]] for d in docs if d[2] == s) for s in names}
    budget, open_, target = sum(size[d[0]] for d in docs), dict(weight), {}
    while open_:
        share = (budget - sum(target.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if share * w > 3 * words[s]]
        target |= {s: 3 * words[s] for s in full} if full else {s: share * w for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if s not in target}

    # Every source's queue, copy after copy, in the order of the hash; rows of equal hash finish together.
    hashed = df.select("doc_id", "source", F.xxhash64(F.lit(17), "doc_id", "text").alias("order")).collect()
    queue = []
    for name in names:
        mine = sorted((r["order"], r["doc_id"]) for r in hashed if r["source"] == name)
        for copy in range(3):
            for order, doc in mine:
                done = copy * words[name] + sum(size[d] for o, d in mine if o <= order)
                queue.append((done / weight[name], order, doc))
    queue.sort()
    served = [q for q in queue if sum(size[d] for f, o, d in queue if (f, o) <= q[:2]) <= budget]
    assert [r["doc_id"] for r in mixing.mix(df, words_of).collect()] == [doc for _, _, doc in served]

    source, times = {d[0]: d[2] for d in docs}, {i: sum(d[0] == i for d in docs) for i in size}
    taken = dict.fromkeys(names, 0)
    assert sorted(r["id"] for r in got) == sorted(d[0] for d in docs)
    for r in got:
        assert (r["size"], r["words"]) == (size[r["id"]], words[source[r["id"]]])
        assert r["copies"] * times[r["id"]] == sum(doc == r["id"] for _, _, doc in served) and 0 <= r["copies"] <= 3
        assert r["target"] == pytest.approx(target[source[r["id"]]])
        taken[source[r["id"]]] += r["size"] * r["copies"]
    assert sum(taken.values()) <= budget
    for s in names:
        assert abs(taken[s] - target[s]) <= 2 * max(size[d[0]] for d in docs if d[2] == s) + max(size.values())


def test_mix_keeps_columns_of_any_name(spark):
    df = spark.createDataFrame([(1, "a b", "x", 7, 8, 9), (2, "c", None, 7, 8, 9)], "doc_id int, text string, source string, finish int, `range` int, size int")
    got = mixing.mix(df, F.regexp_count("text", F.lit(jobs.WORD)))
    assert got.columns == df.columns and {tuple(r)[3:] for r in got.collect()} == {(7, 8, 9)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_top_k(spark, scale):
    data = [(r["vec_id"], r["embedding"]) for r in given("embeddings", scale)]
    data += [(100000, [0.5] * 3), (100020, []), (100040, [math.nan]), (100060, [1.0, None]), (100080, None), (100100, [math.inf])]
    usable = {i: [math.floor(64 * x) for x in v] for i, v in data if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, a in usable.items():
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != q)[:20]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    got = vectors.top_k(spark.createDataFrame(data, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0)
    assert rows(got) == sorted(want, key=repr)


def test_tokens(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    # Made-up texts with control strings and long pieces.
    data = [*docs, (900, "a<|endoftext|>b  <|endoftext|>", None, None, 0), (901, "ａ１²½٣̀é\x1c\x85 日本語" * 200, None, None, 0)]
    df = spark.createDataFrame(data, DOCS)
    codec = bpe.Codec(df, file, lexicon_words=200)
    reference = Tokenizer.from_file(file)
    got = {r["doc_id"]: r for r in codec.decode(codec.encode(df)).collect()}
    for doc, text, *_ in data:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert got[doc]["token_ids"] == ids
        assert got[doc]["decoded"] == reference.decode(ids, skip_special_tokens=False) == (text or "")


def test_workers_convert_a_batch_in_parts():
    texts = pa.array(["a" * 700_000, None, "b" * 700_000, "", "c" * 2_500_000, "d"])
    parts = list(bpe._parts(pa.record_batch({"text": texts}), 0))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == texts.to_pylist()
    assert [len(p) for p in parts] == [3, 2, 1]


def test_archives(spark, tmp_path):
    # Made-up pages: equal ones, an oversized one, some that quote a record's first line, also at their end or a chunk's.
    pages = [
        (3, "http://a/é b", "<p>é</p>"), (1, None, "<p>é</p>"), (7, "u", None), (5, "u\r\nWARC/1.1", ""), (9, "u", "x" * 5000 + "é" * 500),
        (None, "u", "none"), (11, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb"), (12, "u", "<p>é</p>"),
        (13, "u", "ends in WARC/1.1"), (14, "u", "x" * 692 + "WARC/1.1" + "y" * 50), (15, "u", "WARC/1.1\r"), (16, "u", "x" * 691 + "WARC/1.1\r\nz"),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    for least in (0, 6, 100):
        path = str(tmp_path / f"archive-{least}")
        warc.write_archives(df, path, min_revisit_bytes=least, chunk_bytes=700)
        got = {(r["record"].split(":")[2], r["payload_bytes"], r["digest"], r["kind"], r["refers_to"] and r["refers_to"].split(":")[2]) for r in warc.read_archives(spark, path).collect()}
        want = set()
        for page, _, html in pages:
            data = (html or "").encode()
            first = min((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
            again = len(data) >= least and first != page
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.add((str(page or "none"), len(data), digest, "revisit" if again and page else "response", str(first) if again and page else None))
        assert got == want


@pytest.mark.parametrize("name", ["mixed_documents", "near_duplicate_documents", "repeated_passages", "license_mentions", "personal_data", "document_quality", "token_round_trip"])
def test_jobs_return_every_document(spark, name):
    got = getattr(jobs, name)(spark, folder("odd"))
    assert sorted(r["doc_id"] for r in got.select("doc_id").collect()) == sorted(r["doc_id"] for r in given("documents", "odd"))
