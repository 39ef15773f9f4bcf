"""Document fingerprints: the k smallest hashes of a text's word shingles.

A shingle is a run of five words. All of a text's different shingles are hashed
and the ``SIZE`` smallest hashes kept, in order. The smallest hashes are a random
sample of the shingles, and the same sample in every text that has them, so two
fingerprints tell how much two texts share without looking at either text again.
Fingerprints of parts merge into the fingerprint of the whole, since the smallest
hashes of a union are among the smallest of its parts.

Everything is a Spark expression over one row, except ``merge``, which groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hashes kept of each text, and words in a shingle.
SIZE, WORDS = 128, 5
#: What separates words: every ASCII character but letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Different 64-bit hashes.
_HASHES = 2.0 ** 64


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """Fingerprint of a text: its smallest shingle hashes, ascending, as array<bigint>.

    Words are lower-cased; equal texts have equal fingerprints. A text of fewer
    words than a shingle has one shingle of all its words; a text without words,
    an empty one and null have none: their fingerprint is the empty array.
    """
    def hashes(w: Column) -> Column:
        every = F.transform(w, lambda word, i: F.xxhash64(word, *[F.get(w, i + k) for k in range(1, words)]))
        whole = F.slice(every, 1, F.greatest(F.size(w) - (words - 1), F.lit(1)))  # the last words start no full shingle
        return F.slice(F.sort_array(F.array_distinct(whole)), 1, size)

    return _let(F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN), ""), lambda w: F.xxhash64(w)), hashes)


def _reach(sketch_: Column, size: int) -> Column:
    """Up to this hash a fingerprint holds every shingle of its text; all hashes where it is not full."""
    return F.when(F.size(sketch_) >= size, F.element_at(sketch_, -1)).otherwise(F.lit(2 ** 63 - 1))


def _shares(a: Column, b: Column, size: int, of) -> Column:
    """``of(a, b)`` over the hashes that both fingerprints would hold if their texts had them."""
    def inner(both: Column) -> Column:
        reach = F.least(_reach(both["a"], size), _reach(both["b"], size))
        within = F.struct(F.filter(both["a"], lambda h: h <= reach).alias("a"), F.filter(both["b"], lambda h: h <= reach).alias("b"))
        return _let(within, lambda w: of(w["a"], w["b"]))
    return _let(F.struct(a.alias("a"), b.alias("b")), inner)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of shingles in both texts among those in either, 0 to 1; two texts without words are alike (1)."""
    def share(x: Column, y: Column) -> Column:
        either = F.size(F.array_union(x, y))
        return F.when(either > 0, F.size(F.array_intersect(x, y)) / either).otherwise(F.lit(1.0))
    return _shares(a, b, size, share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has, 0 to 1.

    A text without words is contained in every text (1). Where the second text is
    so much longer that none of the first one's hashes lie within reach, null.
    """
    def share(x: Column, y: Column) -> Column:
        return F.when(F.size(x) > 0, F.size(F.array_intersect(x, y)) / F.size(x))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(_shares(a, b, size, share))


def distinct_shingles(sketch_: Column, size: int = SIZE) -> Column:
    """Estimated number of different shingles behind a fingerprint; exact while it is not full."""
    spread = (F.element_at(sketch_, -1).cast("double") + _HASHES / 2) / _HASHES
    return F.when(F.size(sketch_) >= size, (size - 1) / spread).otherwise(F.size(sketch_).cast("double"))


def merge(parts: DataFrame, by: list[str], sketch_: str = "sketch", size: int = SIZE) -> DataFrame:
    """One fingerprint for each group ``by``: that of all shingles of the group's parts.

    Null keys form a group. Equal hashes meet first and each task then passes on
    no more than ``size`` hashes of a group, so a group of very many parts is no
    heavy task. A group whose parts are all empty or null has an empty fingerprint.
    """
    keys = [F.col(f"`{c}`") for c in by]
    hashes = parts.select(*keys, F.explode_outer(f"`{sketch_}`").alias("__hash")).distinct()
    least = Window.partitionBy(*keys).orderBy(F.col("__hash").asc_nulls_last())
    return (hashes.withColumn("__place", F.row_number().over(least)).where(F.col("__place") <= size)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("__hash")).alias(sketch_)))


def as_text(sketch_: Column) -> Column:
    """A fingerprint as short text: eight bytes a hash in base64."""
    return F.base64(F.unhex(F.array_join(F.transform(sketch_, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
