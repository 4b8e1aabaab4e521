"""Slow, plain versions of the operators, to compare with on small tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def simhash(text, size=4):
    words = WORD.findall(lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def simhash_components(rows, distance=4):
    prints = {i: simhash(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= distance]
    joined = components(prints, links)
    return {(i, f"{prints[i]:016x}", joined[i]) for i in prints}


def without_repeats(rows, depth=400):
    places = defaultdict(list)
    texts = [(i, (t or "").encode()) for i, t in rows]
    for n, (_, t) in enumerate(texts):
        for a in range(len(t) - depth + 1):
            places[t[a : a + depth]].append((n, a))
    gone = [bytearray(len(t)) for _, t in texts]
    for found in places.values():
        if len(found) > 1:
            for n, a in found:
                gone[n][a : a + depth] = b"\1" * depth
    out = []
    for (i, t), g in zip(texts, gone):
        kept = bytes(b for b, x in zip(t, g) if not x)
        out.append((i, len(t), sum(g), len(re.findall(b"\1+", bytes(g))), sha(kept)))
    return sorted(out)


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def license_phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    found = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def personal_data(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in kinds.items()}
    return *(len(v) for v in spans.values()), sha(",".join(x for v in spans.values() for x in v))


def statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def surprise(texts, classes, order=5, symbols=64):
    """Surprise of each text per letter or digit, under modified Kneser-Ney models that leave out the run being judged."""
    out = {}
    for lang in {lang for lang, _ in texts}:
        seen = {size: Counter() for size in range(1, order + 1)}
        rows = [(i, [28] * (order - 1) + classes(text)) for i, (name, text) in enumerate(texts) if name == lang]
        windows = {i: [tuple(row[a : a + order]) for a in range(len(row) - order + 1)] for i, row in rows}
        for found in windows.values():
            seen[order].update(found)
        for size in range(order - 1, 0, -1):
            seen[size].update(run[1:] for run in seen[size + 1])
        discount, total, held = {}, Counter(), Counter()
        for size, counts in seen.items():
            n = [max(1, sum(c == i for c in counts.values())) for i in (1, 2, 3, 4)]
            y = n[0] / (n[0] + 2 * n[1])
            raw = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
            discount[size] = [0, *(min(max(d, 0.05), top) for d, top in zip(raw, (0.95, 1.9, 2.9)))]
            for run, c in counts.items():
                total[run[:-1]] += c
                held[run[:-1]] += discount[size][min(c, 3)]

        def chance(run, own):
            if not run:
                return 1 / symbols
            off, c = discount[len(run)], seen[len(run)][run]
            own = own and len(run) > 2
            lower = chance(run[1:], own and c == 1)
            left, rest = c - own, total[run[:-1]] - own
            mass = held[run[:-1]] - off[min(c, 3)] + off[min(left, 3)]
            return (left - off[min(left, 3)] + mass * lower) / rest if rest else lower

        for i, found in windows.items():
            out[i] = -sum(math.log(chance(run, True)) for run in found) / max(1, sum(c.isalnum() or c > "\x7f" for c in (texts[i][1] or "").encode().decode("latin-1")))
    return [out[i] for i in range(len(texts))]
