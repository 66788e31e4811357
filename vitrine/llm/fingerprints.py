"""Document fingerprints by Order MinHash, which follow the edit distance of texts.

The k-mers of a text are the runs of five words that end at each of its words, with
blanks before the first. Of a very long word, and of one in a script without spaces, each
character counts as a word, so that an edit changes only the k-mers around it. K-mers are numbered by occurrence and dealt into four groups by
hash. Each coordinate of a fingerprint belongs to a group; it orders the numbered k-mers
at random in each of two halves, takes the least of both halves and hashes the two in
the order in which the text has them. Texts that share k-mers in the same order thus
share coordinates.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS, GROUP_COORDINATES = 4, 16
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1
_DIGITS = 4
_NONE = "-" * _DIGITS
_UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
#: A whole word of up to 64 characters, or else a single character.
_WORD = rf"(?<!\S)[^\s{_UNSPACED}]{{1,64}}+(?!\S)|\S"


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it many times in one expression."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _pairs(a: Column, b: Column, ahead: int) -> Column:
    """Hashes of each element of ``b`` with the one of ``a`` that is ``ahead`` places after it."""
    return F.zip_with(F.slice(a, ahead + 1, F.size(a) - ahead), F.slice(b, 1, F.size(a) - ahead), lambda x, y: F.xxhash64(y, x))


def _numbered_kmers(text: Column) -> Column:
    """The k-mers of a text as numbers: a hash of the k-mer and its occurrence, then its place."""
    words = F.concat(F.array_repeat(F.lit(0).cast("long"), 4), F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    fives = _let(words, lambda one: _let(_pairs(one, one, 1), lambda two: _pairs(one, _pairs(two, two, 2), 4)))
    kmer = lambda x: F.shiftright(x, PLACE_BITS)
    same_before = lambda found: lambda x, i: kmer(x).eqNullSafe(kmer(F.get(found, i - 1)))

    def numbered(again: Column) -> Column:
        """Second and later occurrences, which are sorted, with their numbers."""
        begins = F.filter(F.transform(again, lambda x, i: F.when(~same_before(again)(x, i), i)), lambda i: i.isNotNull())
        return _let(begins, lambda starts: F.flatten(F.transform(starts, lambda a, r: F.transform(
            F.slice(again, a + 1, F.coalesce(F.get(starts, r + 1), F.size(again)) - a),
            lambda x, n: F.xxhash64(kmer(x), n).bitwiseAND(~_PLACE).bitwiseOR(x.bitwiseAND(_PLACE))))))

    # a later occurrence also stays under the first one's number, where its place is never the least
    placed = F.sort_array(F.transform(fives, lambda x, i: x.bitwiseAND(~_PLACE).bitwiseOR(i.bitwiseAND(_PLACE))))
    return F.when(text.rlike(r"\S"), _let(placed, lambda found: _let(
        F.filter(found, same_before(found)),
        lambda again: F.when(F.size(again) == 0, found).otherwise(F.concat(found, numbered(again))))))


def _orders(seed: int) -> list[tuple[int, int]]:
    """For each coordinate of a group, two numbers: k-mers are ordered by their distance to the first or second in XOR.

    The two differ in the top bit only, so each is nearest to k-mers of its own half.
    """
    draw = random.Random(seed)
    firsts = [draw.getrandbits(63) & ~_PLACE for _ in range(GROUP_COORDINATES)]
    return [(x, x - (1 << 63)) for x in firsts]


def fingerprints(documents: DataFrame, columns: list[str], keep: list[str] | None = None, seed: int = 11) -> DataFrame:
    """Fingerprint one or more text columns of each document.

    Returns ``doc_id``, the columns named in ``keep`` and, for each text column ``c``,
    ``c_fingerprint``: 64 coordinates of four hexadecimal digits, or of four hyphens where
    a short text has no k-mer for them. Equal texts have equal fingerprints. A null or
    blank text has hyphens only. Rows that agree in ``doc_id`` and ``keep`` count as one
    document with the k-mers of all of them. Other columns are ignored; an empty table gives no rows.
    """
    orders, keys = _orders(seed), ["doc_id", *(keep or [])]
    texts = F.array(*(F.struct(F.lit(i).alias("which"), F.col(c).alias("text")) for i, c in enumerate(columns)))
    rows = (documents.select(*keys, F.explode(texts).alias("t"))
            .select(*keys, "t.which", F.explode_outer(_numbered_kmers(F.col("t.text"))).alias("kmer")))
    group = F.shiftright("kmer", PLACE_BITS).bitwiseAND(GROUPS - 1)
    least = rows.groupBy(*keys, "which", group.alias("group")).agg(*(
        F.min(F.col("kmer").bitwiseXOR(F.lit(order))).alias(f"k{i}_{half}")
        for i, pair in enumerate(orders) for half, order in enumerate(pair)))

    def coordinate(i: int) -> Column:
        a, b = (F.col(f"k{i}_{half}").bitwiseXOR(F.lit(orders[i][half])) for half in (0, 1))
        kmer = lambda x: F.shiftright(x, PLACE_BITS)
        ordered = F.when(a.bitwiseAND(_PLACE) <= b.bitwiseAND(_PLACE), F.xxhash64(kmer(a), kmer(b))).otherwise(
            F.xxhash64(kmer(b), kmer(a)))
        return F.substring(F.hex(ordered.bitwiseOR(-(1 << 63))), 16 - _DIGITS + 1, _DIGITS)

    each = least.select(*keys, "which", "group", F.lower(F.concat(*(coordinate(i) for i in range(GROUP_COORDINATES)))).alias("part"))
    one = lambda which: F.concat(*(F.coalesce(
        F.max(F.when((F.col("which") == which) & (F.col("group") == g), F.col("part"))),
        F.lit(_NONE * GROUP_COORDINATES)) for g in range(GROUPS)))
    return each.groupBy(*keys).agg(*(one(i).alias(f"{c}_fingerprint") for i, c in enumerate(columns)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal coordinates among those that either fingerprint has; two blank texts are alike."""
    def count(test) -> Column:
        places = F.sequence(F.lit(1), F.lit(GROUPS * GROUP_COORDINATES * _DIGITS), F.lit(_DIGITS))
        return F.size(F.filter(places, lambda i: test(F.substring(a, i, _DIGITS), F.substring(b, i, _DIGITS))))

    same = count(lambda x, y: (x == y) & (x != _NONE))
    some = count(lambda x, y: (x != _NONE) | (y != _NONE))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(some, F.lit(1)))
