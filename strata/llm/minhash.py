"""Document fingerprints by one-permutation MinHash, packed into a few bits per bin.

Each shingle is hashed once. The hash picks one of 256 bins, and every bin keeps its least hash.
An empty bin borrows from a filled one, found by a random order of the bins that is its own, so
that texts with nearly the same filled bins borrow alike (optimal densification). Four bits per
bin are stored. Some of them agree by chance, which the estimate of the likeness takes off.

Everything is an expression over columns, evaluated by Spark itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BINS, BITS = 256, 4
#: A hash's upper 8 bits are its bin; the rest, all set, mark an empty one.
_BELOW = 56
_EMPTY = (1 << _BELOW) - 1
#: Lenders tried one by one before an empty bin ranks all filled ones.
_TRIES = 16


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingles(words: Column) -> Column:
    """A hash for every five consecutive words, one for the whole text if it has fewer."""
    whole = F.array(F.xxhash64(words))
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    each = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(F.size(words) < SHINGLE, whole).otherwise(each)


def _bins(hashes: Column) -> Column:
    """The least hash of every bin, null where there is none."""
    marks = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), lambda b: F.shiftleft(b.cast("bigint"), _BELOW).bitwiseOR(F.lit(_EMPTY)))
    bin_of = lambda h: F.shiftright(h, _BELOW)
    # With a mark at the end of every bin, the first of each bin in order makes up the table.
    first = _let(
        F.sort_array(F.concat(hashes, marks)),
        lambda all_: F.filter(all_, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(all_, i - 1)))),
    )
    return F.transform(first, lambda h: F.when(h.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, h))


def _densified(bins: Column) -> Column:
    """The bins with every empty one filled from the first filled bin in its own random order."""

    def fill(filled: Column) -> Column:
        def lend(h: Column, i: Column) -> Column:
            tries = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(_TRIES)]
            ranked = F.transform(filled, lambda f: F.struct(F.xxhash64(i, F.shiftright(f, _BELOW)).alias("rank"), f.alias("hash")))
            return F.coalesce(h, *tries, F.array_min(ranked)["hash"])

        return F.transform(bins, lend)

    return _let(F.filter(bins, lambda h: h.isNotNull()), fill)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's five-word shingles: 256 bins of 4 bits, packed into 16 ``bigint``.

    Words are runs without ASCII white space, in lower case. A text of fewer than five words is
    one shingle; one without words, or null, has a fingerprint too, which all such texts share.
    Equal texts have equal fingerprints. A text's words and hashes are held in memory at once,
    about ten times its size.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    bins = _let(_let(hashed, _shingles), _bins)
    # The bin's number is hashed too, so that a borrowed value doesn't repeat the lender's bits.
    low = lambda h, i: F.xxhash64(h, i).bitwiseAND(F.lit((1 << BITS) - 1))
    codes = F.transform(_let(bins, _densified), low)
    per_word = 64 // BITS

    def pack(codes: Column) -> Column:
        join = lambda word, code: F.shiftleft(word, BITS).bitwiseOR(code)
        return F.transform(
            F.sequence(F.lit(1), F.lit(BINS), F.lit(per_word)),
            lambda start: F.aggregate(F.slice(codes, start, F.lit(per_word)), F.lit(0).cast("bigint"), join),
        )

    return _let(codes, pack)


def as_hex(print_: Column) -> Column:
    """A fingerprint as text: one hex digit per bin."""
    return F.array_join(F.transform(print_, lambda w: F.lower(F.lpad(F.hex(w), 16, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two fingerprinted texts have in common, from 0 to 1.

    Bins with different shingles agree in 4 bits once in 16 times; the estimate takes that off.
    Its standard error is about 0.03 at most, and more for texts of two or three shingles, of which
    two may fall into one bin. Null if a fingerprint is null.
    """
    ones = F.lit(int("1" * (64 // BITS), 16))

    def unequal(x: Column, y: Column) -> Column:
        differs = x.bitwiseXOR(y)
        any_bit = differs.bitwiseOR(F.shiftrightunsigned(differs, 1))
        return F.bit_count(any_bit.bitwiseOR(F.shiftrightunsigned(any_bit, 2)).bitwiseAND(ones))

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda n, m: n + m)
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (1 - differing / BINS - chance) / (1 - chance))
