"""A minimal acyclic transducer from words to token ids, kept as flat arrays in one file.

Words that end alike share states. Every transition carries the number of stored words that it
skips, so the sum along a word's path is the word's place in sorted order, and that place leads
to its ids. The file is memory-mapped: all worker processes of a machine share its pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


def compile_lexicon(entries: dict[bytes, Sequence[int]], path: str) -> None:
    """Writes the transducer of ``entries`` (words without empty ones, to their ids) to ``path``."""
    registered: dict[tuple, int] = {}
    below: list[int] = []  # words that can be completed from a state
    rows: list[tuple[int, int, int]] = []  # state and byte, next state, words skipped

    def register(state: list) -> int:
        final, arcs = state
        key = (final, tuple(arcs))
        if key not in registered:
            number, count = len(below), int(final)
            registered[key] = number
            for byte, target in arcs:
                rows.append((number << 8 | byte, target, count))
                count += below[target]
            below.append(count)
            finals.append(final)
        return registered[key]

    finals: list[bool] = []
    words = sorted(entries)
    path_states: list[list] = [[False, []]]  # states of the last word that can still grow
    last = b""

    def close(length: int) -> None:
        while len(path_states) > length + 1:
            state = path_states.pop()
            path_states[-1][1].append((last[len(path_states) - 1], register(state)))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        path_states.extend([False, []] for _ in word[shared:])
        path_states[-1][0] = True
        last = word
    close(0)
    root = register(path_states[0])
    rows.sort()
    ids = [entries[w] for w in words]
    ends = np.cumsum([0, *map(len, ids)])
    flat = [i for row in ids for i in row]
    head = [len(rows), len(finals), len(words), root]
    parts = [head, *(zip(*rows) if rows else ([], [], [])), finals, ends, flat]
    np.save(path, np.concatenate([np.asarray(list(p), np.int64) for p in parts]).astype(np.int32))


class Lexicon:
    """Looks up many words at once in a file written by :func:`compile_lexicon`."""

    def __init__(self, path: str):
        data = np.asarray(np.load(path, mmap_mode="r"))
        arcs, states, words, self._root = (int(x) for x in data[:4])
        cuts = np.cumsum([4, arcs, arcs, arcs, states, words + 1])
        self._keys, self._next, self._skip, self._final, self._ends = (data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))
        self._ids = data[cuts[-1] :]

    def find(self, words: Iterable[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit integers, or None for a word not stored."""
        words = list(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if not len(self._keys):
            return [None] * len(words)
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        state, place = np.full(len(words), self._root), np.zeros(len(words), np.int64)
        live, step = np.flatnonzero(sizes > 0), 0
        state[sizes == 0] = -1
        while len(live):
            key = state[live] << 8 | text[starts[live] + step]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            there = self._keys[arc] == key
            state[live[~there]] = -1
            live, arc = live[there], arc[there]
            place[live] += self._skip[arc]
            state[live] = self._next[arc]
            step += 1
            live = live[sizes[live] > step]
        stored = (state >= 0) & (self._final[state] == 1)
        return [
            self._ids[self._ends[p] : self._ends[p + 1]].tobytes() if ok else None
            for p, ok in zip(place.tolist(), stored.tolist())
        ]
