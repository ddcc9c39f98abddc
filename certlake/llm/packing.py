"""Pack documents into training sequences by non-negative least squares.

Token counts are put into 256 length classes.  All combinations of up to three
classes that fill a window exactly are candidate patterns; non-negative least
squares finds how often to repeat each so that together they use up the
histogram of lengths.  The counts are rounded, and what is left is packed
greedily, largest first.  Only the histogram, whose size is fixed, is solved
on the driver; documents get their places from it through joins.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certlake.llm.subwords import encoder
from certlake.session import scratch_dir
from certlake.sources.tables import read_table

WINDOW = 4096
CLASSES = 256

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, size_class int, rank long"


def combinations(classes: int) -> np.ndarray:
    """All sets of one to three classes whose sum is ``classes``, zero-padded."""
    found = [(classes, 0, 0)]
    found += [(classes - i, i, 0) for i in range(1, classes // 2 + 1)]
    found += [(classes - i - j, i, j) for j in range(1, classes // 3 + 1) for i in range(j, (classes - j) // 2 + 1)]
    return np.array(found)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int | None = None) -> np.ndarray:
    """The x >= 0 that minimises |ax - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    used = np.zeros(a.shape[1], dtype=bool)
    slope = a.T @ b
    least = 1e-9 * max(1.0, float(np.abs(slope).max(initial=0)))
    for _ in range(rounds or 3 * a.shape[0]):
        best = int(np.argmax(np.where(used, -np.inf, slope)))
        if used[best] or slope[best] <= least:
            break
        used[best] = True
        while True:
            which = np.flatnonzero(used)
            wanted = np.linalg.lstsq(a[:, which], b, rcond=None)[0]
            if (wanted > 0).all():
                break
            low = wanted <= 0
            now = x[which]
            step = float((now[low] / np.maximum(now[low] - wanted[low], 1e-300)).min())
            x[which] = np.maximum(now + step * (wanted - now), 0)
            x[which[low & (x[which] <= 1e-12)]] = 0
            used &= x > 0
            if not used.any():
                break
        x[:] = 0
        which = np.flatnonzero(used)
        if len(which):
            x[which] = np.linalg.lstsq(a[:, which], b, rcond=None)[0]
        slope = a.T @ (b - a @ x)
    return np.maximum(x, 0)


def patterns(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """How to use up a histogram: (repeats, classes of the pieces) patterns.

    ``histogram[c]`` counts the pieces of class ``c``, 1 to the window's size in
    classes.  Every piece is in exactly one pattern.
    """
    classes = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    if not left.sum():
        return []
    sets = combinations(classes)
    a = np.zeros((classes + 1, len(sets)))
    for column in range(3):
        np.add.at(a, (sets[:, column], np.arange(len(sets))), 1)
    a[0] = 0
    repeats = np.rint(nonnegative_least_squares(a, left / left.max()) * left.max()).astype(np.int64)
    plan = []

    def use(pieces: list[int], most: int | None = None) -> None:
        kinds, each = np.unique(pieces, return_counts=True)
        times = int((left[kinds] // each).min())
        times = times if most is None else min(most, times)
        if times > 0:
            left[kinds] -= times * each
            plan.append((times, pieces))

    for column in np.argsort(-repeats, kind="stable"):
        if repeats[column] > 0:
            use([int(c) for c in sets[column] if c], int(repeats[column]))
    while left.any():
        room, pieces = classes, []
        for kind in np.flatnonzero(left)[::-1].tolist():
            fits = min(room // kind, int(left[kind]))
            pieces += [kind] * fits
            room -= fits * kind
        use(pieces)
    return plan


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and cut them into pieces of at most a window.

    Null texts are empty and leave just the end id.  ``rank`` numbers the
    pieces of a length class within the task ``part`` that cut them.
    """
    width = -(-window // CLASSES)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        seen = np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for at, ids, offsets in encode(batch.column(1)):
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
                tokens = np.diff(offsets) + 1
                counts = -(-tokens // window)
                row = np.repeat(np.arange(len(tokens)), counts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
                length = np.minimum(tokens[row] - start, window)
                begin = (np.cumsum(tokens) - tokens)[row] + start
                raw = memoryview(ids).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
                kind = -(-length // width)
                order = np.argsort(kind, kind="stable")
                rank = np.empty(len(kind), np.int64)
                rank[order] = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
                rank += seen[kind]
                seen += np.bincount(kind, minlength=CLASSES + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(tokens)).cast(pa.int64()).take(pa.array(row)),
                        pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(tokens[row]),
                        pa.array(np.full(len(row), part, np.int32)), pa.array(kind.astype(np.int32)), pa.array(rank),
                    ],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "size_class", "rank"],
                )

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Give every piece of ``docs`` its sequence and its offset there.

    Each token of each row lies in one piece and each piece in one sequence;
    repeated rows are packed as often as they occur, and no documents give no
    sequences.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "packing")
    cut_documents(docs, tokenizer, end_id, window).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("size_class", "part").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(CLASSES + 1, np.int64)
    for row in counts.groupBy("size_class").agg(F.sum("n").alias("n")).collect():  # one row a class
        histogram[row.size_class] = row.n

    slots, used, sequence = [], np.zeros(CLASSES + 1, np.int64), 0
    for times, kinds in patterns(histogram):
        for slot, kind in enumerate(kinds):
            first = int(used[kind])
            slots.append((kind, first, first + times, sequence - first, slot))
            used[kind] += times
        sequence += times
    slots = spark.createDataFrame(slots, "size_class int, first long, last long, shift long, slot int")

    before = Window.partitionBy("size_class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("size_class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.col("rank") + F.col("before")
    in_front = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.join(counts, ["size_class", "part"])
        # The patterns depend on the 256 classes, not on the corpus' size.
        .join(F.broadcast(slots), "size_class")
        .where((number >= F.col("first")) & (number < F.col("last")))
        .withColumn("sequence_id", number + F.col("shift"))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
            F.coalesce(F.sum("length").over(in_front), F.lit(0)).alias("offset"),
        )
    )


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, encoded with the word-level vocabulary."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer, end_id=2)
