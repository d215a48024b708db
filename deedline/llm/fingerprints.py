"""Compact document fingerprints that tell how alike two texts are.

One-permutation MinHash: every word shingle is hashed once, the high bits of
the hash name its bin and each bin keeps its smallest hash. An empty bin takes
the value of the first filled bin in an order of its own. Only the lowest
`BITS` bits of each value are stored, packed into longs; since those agree by
chance once in 2**BITS, the likeness is corrected for that.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BITS = 256, 4
_PER_LONG = 64 // BITS
#: Attempts to fill an empty bin before all bins are looked through.
_TRIES = 8
_SPACE = "\t\n\u000b\f\r "


def _with(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` needs it."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, width: int) -> Column:
    """A hash for each `width`-word shingle of a text; a text with fewer words is one shingle."""
    words = F.split(F.btrim(text, F.lit(_SPACE)), "[\t\n\u000b\f\r ]+")
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def shingles(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(h) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(width))))

    return _with(hashes, shingles)


def _bin(value: Column) -> Column:
    """Signed high bits: they rise with the value, so each bin's values lie together when sorted."""
    return F.shiftright(value, 64 - (BINS.bit_length() - 1))


def _smallest(hashes: Column) -> Column:
    """For each bin the smallest hash in it, or null."""

    def firsts(h: Column) -> Column:
        return F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1))))

    def place(found: Column) -> Column:
        def by_bin(bins: Column) -> Column:
            every = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
            return F.transform(every, lambda b: F.get(found, (F.array_position(bins, b) - 1).cast("int")))

        return _with(F.transform(found, _bin), by_bin)

    return _with(_with(F.sort_array(hashes), firsts), place)


def _filled(values: Column) -> Column:
    """`values` with each empty bin filled from another; every bin tries all bins in its own order."""

    def fill(v: Column) -> Column:
        def attempt(seed: Column, t: Column) -> Column:
            low = F.lit(BINS - 1)
            step = F.shiftright(seed, 8).bitwiseAND(low).bitwiseOR(F.lit(1))
            return F.get(v, (seed.bitwiseAND(low) + step * t).bitwiseAND(low).cast("int"))

        def search(b: Column) -> Column:
            seed = F.xxhash64(b)
            every = F.sequence(F.lit(_TRIES), F.lit(BINS - 1))
            rest = F.filter(F.transform(every, lambda t: attempt(seed, t)), lambda x: x.isNotNull())
            return F.coalesce(F.get(v, b), *(attempt(seed, F.lit(t)) for t in range(_TRIES)), F.get(rest, F.lit(0)))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), search)

    return _with(values, fill)


def fingerprint(text: Column, width: int = 5) -> Column:
    """The packed fingerprint (array of longs) of a text's `width`-word shingles.

    Words are runs of characters other than ASCII white space. Equal texts
    have equal fingerprints. A text that is null, empty or without words has an
    empty array.
    """

    def pack(values: Column) -> Column:
        def long(j: Column) -> Column:
            part = F.slice(values, j * _PER_LONG + 1, F.lit(_PER_LONG))
            low = F.lit((1 << BITS) - 1)
            return F.aggregate(part, F.lit(0).cast("long"), lambda x, v: F.shiftleft(x, BITS).bitwiseOR(v.bitwiseAND(low)))

        return F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)), long)

    has_words = F.length(F.btrim(text, F.lit(_SPACE))) > 0
    packed = _with(_filled(_smallest(shingle_hashes(text, width))), pack)
    return F.when(has_words, packed).otherwise(F.array().cast("array<bigint>"))


def as_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal digits, one for each bin."""
    return F.concat_ws("", F.transform(packed, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two empty fingerprints are fully alike; an empty one is unlike any other.
    """
    ones = F.lit(int("0001" * _PER_LONG, 2))

    def unlike(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        z = z.bitwiseOR(F.shiftrightunsigned(z, 2))
        return F.bit_count(z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseAND(ones))

    differ = F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda s, x: s + x)
    chance = 2.0**-BITS
    corrected = F.greatest(F.lit(0.0), (1 - differ / BINS - chance) / (1 - chance))
    empty = (F.size(a) == 0) | (F.size(b) == 0)
    return F.when(empty, (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)
