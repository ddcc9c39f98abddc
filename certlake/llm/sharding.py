"""Reproducible shuffling of rows into shards of equal length.

Rows are numbered in key order; a Feistel network permutes the numbers, and
walks on along its cycle whenever it leaves their range.  A row's place in the
shuffle follows from its number, the row count and the seed alone: shard and
slot are the remainder and the quotient by the number of shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certlake.session import scratch_dir
from certlake.sources.tables import read_table

ROUNDS = 6
SHARDS = 24
#: ``monotonically_increasing_id`` keeps the partition above these bits.
PARTITION_BITS = 33


def number_rows(rows: DataFrame, keys: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the order of ``keys``, without gaps.

    Null keys come first.  Rows with equal keys are numbered in any order, so
    ``keys`` should tell all rows apart that are not copies.  The sorted rows
    are stored once, which fixes the numbers if executors are lost.
    """
    path = scratch_dir(rows.sparkSession, "numbered")
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", PARTITION_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition.
    parts = stored.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    return stored.join(F.broadcast(parts), "_part").withColumn(name, number).drop("_at", "_part", "_before")


def sides(n: int) -> tuple[int, int]:
    """Two near-equal numbers whose product is ``n`` or slightly more."""
    root = max(1, math.isqrt(n))
    return min(((a, -(-n // a)) for a in range(root, root + 100)), key=lambda s: (s[0] * s[1], s[0]))


def permuted(number: Column, n: int, seed: int) -> Column:
    """Place of row ``number`` (0 to n - 1) in a random order of ``n`` rows.

    Different numbers get different places.  At most as many steps lead back
    into the range as the network's domain has numbers outside it.
    """
    a, b = sides(max(n, 1))

    def network(x: Column) -> Column:
        def turn(state: Column, i: Column) -> Column:
            left, right = state["left"], state["right"]
            return F.when(
                i % 2 == 1,
                F.struct(((left + F.pmod(F.xxhash64(right, i, F.lit(seed)), F.lit(a))) % a).alias("left"), right.alias("right")),
            ).otherwise(F.struct(left.alias("left"), ((right + F.pmod(F.xxhash64(left, i, F.lit(seed)), F.lit(b))) % b).alias("right")))

        start = F.struct(F.floor(x / b).cast("long").alias("left"), F.pmod(x, F.lit(b)).cast("long").alias("right"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["left"] * b + s["right"])

    first = network(number)
    outside = a * b - n
    if outside <= 0:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first, lambda x, _: F.when(x < n, x).otherwise(network(x)))
    return F.when(first < n, first).otherwise(walk)


def shuffle_into_shards(rows: DataFrame, keys: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to ``rows``.

    Shard lengths differ by one at most; slots run from 0 without gaps.  An
    empty table stays empty, and repeated rows get a place each.
    """
    numbered = number_rows(rows, keys)
    place = permuted(F.col("row_number"), numbered.count(), seed)
    return (
        numbered.withColumn("_place", place)
        .withColumn("shard", (F.col("_place") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
        .drop("_place")
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards with equal row counts.

    ``size`` is what a document takes in a shard: its UTF-8 bytes and a length
    field of eight.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )
