"""Token ids on disk in patched frame-of-reference blocks.

A token table is a Parquet folder whose rows are segments: the ids of some
consecutive documents, packed.  A segment's ids are cut into blocks of 256.
Each block stores its smallest id, then every id's distance to it in as many
bits as the 90th percentile of the distances needs; larger distances go to an
exception list.  Block starts are indexed, so any block opens alone.

Segment bytes, little-endian: ``n_ids`` and ``n_exceptions`` (64-bit), then for
all blocks: smallest ids (32), first packed word (32), first exception (32),
widths (8); then packed words (32), exception distances (32) and places (8).

Spark's committer publishes the folder, so a lost executor leaves no half
file.  The table grows with the corpus, and no step holds more than a segment.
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

BLOCK = 256
LANES = 8
PERCENTILE = 0.9
SEGMENT_IDS = 1_000_000

SEGMENT_SCHEMA = "part int, segment int, start long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"


def pack(ids: np.ndarray) -> bytes:
    """One segment of unsigned 32-bit ids; ``unpack`` gives them back."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    values = np.empty(blocks * BLOCK, np.uint32)
    values[:n] = ids
    values[n:] = ids[-1] if n else 0
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    values = values - least[:, None]
    usual = int(np.ceil(PERCENTILE * BLOCK)) - 1
    widths = np.frexp(np.partition(values, usual, axis=1)[:, usual].astype(np.float64))[1].astype(np.uint8)
    outside = values >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    row, place = np.nonzero(outside)
    outliers = values[row, place]
    values[row, place] = 0
    # A block of width w takes w words in each of its lanes.
    words = np.cumsum(widths, dtype=np.int64) * LANES
    starts = words - widths.astype(np.int64) * LANES
    packed = np.zeros(int(words[-1]) if blocks else 0, np.uint32)
    for width in np.unique(widths[widths > 0]).tolist():
        which = np.flatnonzero(widths == width)
        lanes = values[which].reshape(-1, BLOCK // LANES, LANES)
        out = np.zeros((len(which), width, LANES), np.uint32)
        for i in range(BLOCK // LANES):
            word, shift = divmod(i * width, 32)
            out[:, word] |= lanes[:, i] << np.uint32(shift)
            if shift + width > 32:
                out[:, word + 1] |= lanes[:, i] >> np.uint32(32 - shift)
        packed[starts[which, None] + np.arange(width * LANES)] = out.reshape(len(which), -1)
    first = np.searchsorted(row, np.arange(blocks))
    parts = (np.array([n, len(row)], "<u8"), least.astype("<u4"), starts.astype("<u4"), first.astype("<u4"), widths, packed.astype("<u4"), outliers.astype("<u4"), place.astype(np.uint8))
    return b"".join(x.tobytes() for x in parts)


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks ``first`` up to ``last`` (all, by default)."""
    n, n_outliers = (int(x) for x in np.frombuffer(segment, "<u8", 2))
    blocks = -(-n // BLOCK)
    last = blocks if last is None else min(last, blocks)
    if last <= first:
        return np.zeros(0, np.uint32)
    least, starts, patches = np.frombuffer(segment, "<u4", 3 * blocks, 16).reshape(3, blocks)
    widths = np.frombuffer(segment, np.uint8, blocks, 16 + 12 * blocks)
    at = 16 + 13 * blocks
    packed = np.frombuffer(segment, "<u4", int(widths.sum(dtype=np.int64)) * LANES, at)
    at += packed.nbytes
    outliers = np.frombuffer(segment, "<u4", n_outliers, at)
    places = np.frombuffer(segment, np.uint8, n_outliers, at + outliers.nbytes)
    values = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[first:last]).tolist():
        if not width:
            continue
        which = first + np.flatnonzero(widths[first:last] == width)
        words = packed[starts[which, None] + np.arange(width * LANES)].reshape(-1, width, LANES)
        lanes = np.empty((len(which), BLOCK // LANES, LANES), np.uint32)
        mask = np.uint32((1 << width) - 1)
        for i in range(BLOCK // LANES):
            word, shift = divmod(i * width, 32)
            lane = words[:, word] >> np.uint32(shift)
            if shift + width > 32:
                lane = lane | words[:, word + 1] << np.uint32(32 - shift)
            lanes[:, i] = lane & mask
        values[which - first] = lanes.reshape(-1, BLOCK)
    patched = slice(int(patches[first]), n_outliers if last == blocks else int(patches[last]))
    row = np.searchsorted(patches[first:last], np.arange(patched.start, patched.stop), "right") - 1
    values[row, places[patched]] = outliers[patched]
    return (values + least[first:last, None]).reshape(-1)[: n - first * BLOCK]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them at ``path`` by doc_id.

    Every text is encoded whole, null as empty, and ends with ``end_id``.
    Equal doc_ids all stay, next to each other; null ones come first.  Other
    columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        number = start = held = 0
        parts: list = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate([x[0] for x in parts])
            doc_ids = pa.chunked_array([x[1] for x in parts]).combine_chunks()
            lengths = pa.array(np.concatenate([x[2] for x in parts]))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (doc_ids, lengths)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([start]), pa.array([len(ids)]), *lists, pa.array([pack(ids)], pa.binary())],
                names=["part", "segment", "start", "n_ids", "doc_ids", "lengths", "packed"],
            )

        for batch in batches:
            for at, ids, offsets in encode(batch.column(1)):
                doc_ids = batch.column(0).slice(at, len(offsets) - 1).cast(pa.int64())
                parts.append((np.insert(ids, offsets[1:], end_id), doc_ids, np.diff(offsets) + 1))
                held += len(parts[-1][0])
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, start, held, parts = number + 1, start + held, 0, []
        if parts:
            yield segment()

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table, read back from its packed blocks.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own
    with the end id, and ``ids_crc32`` is the checksum of those ids as
    little-endian 32-bit integers.
    """
    table = spark.read.parquet(path)
    # One row per written part, so the window and the broadcast stay small.
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, packed = (batch.column(i)[row] for i in range(4))
                ids = unpack(packed.as_buffer()).astype("<u4", copy=False)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                raw, begins = memoryview(ids).cast("B"), ends - lengths
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + start.as_py()), pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return (
        table.join(F.broadcast(parts), "part")
        .select((F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "packed")
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def token_positions(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as byte-level token blocks and list them from there."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_dir(spark, "token-blocks")
    write_tokens(read_table(spark, source_dir, "documents"), path, tokenizer, end_id=2)
    return read_tokens(spark, path)
