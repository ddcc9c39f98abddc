"""Threshold-scaled sketches: fingerprints that compare very unequal texts.

A text's sketch keeps the hash of every five-word shingle that lies below a
fixed fraction of the hash range.  Long texts keep more hashes, so the share
of a short text inside a long one can be told, and the sketch of a union is
the union of the sketches.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: One in so many hashes is kept, as a power of two.
SCALE_BITS = 2
#: Bits kept of each hash; within two texts, these hardly ever collide.
HASH_BITS = 34


def with_sketch(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of column ``text`` as ``name``, a sorted array of longs.

    Fewer than five words count as one shingle.  A text whose hashes all lie
    above the threshold keeps its smallest, so only a text without words, or a
    null, has an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    short = F.size("_words") < SHINGLE_WORDS

    def shingle(i: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE_WORDS))), 64 - HASH_BITS)

    hashes = (
        F.when(F.size("_words") == 0, F.array().cast("array<bigint>"))
        .when(short, F.array(F.shiftrightunsigned(F.xxhash64(F.array_join("_words", " ")), 64 - HASH_BITS)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS), shingle))
    )
    low = F.filter("_hashes", lambda h: h < 1 << (HASH_BITS - SCALE_BITS))
    return (
        rows.withColumn("_words", words)
        .withColumn("_hashes", hashes)
        .drop("_words")
        .withColumn("_low", low)
        .withColumn(name, F.when((F.size("_low") > 0) | (F.size("_hashes") == 0), F.array_sort(F.array_distinct("_low"))).otherwise(F.array(F.array_min("_hashes"))))
        .drop("_hashes", "_low")
    )


def merge(left: str | Column, right: str | Column) -> Column:
    """Sketch of two texts' shingles together."""
    both = F.array_sort(F.array_union(left, right))
    low = F.filter(both, lambda h: h < 1 << (HASH_BITS - SCALE_BITS))
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(left: str | Column, right: str | Column) -> Column:
    """Share of the smaller text's shingles that the other has, 0 to 1.

    Two texts without words are alike; one of them is unlike any other text.
    """
    least = F.least(F.size(left), F.size(right))
    return F.when(least > 0, F.size(F.array_intersect(left, right)) / least).otherwise((F.size(left) == F.size(right)).cast("double"))


def as_text(sketch: str | Column) -> Column:
    """A sketch as hexadecimal numbers, joined by commas."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), ",")
