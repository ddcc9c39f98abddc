"""Remove passages that repeat an earlier document, word for word.

A passage counts when ``WINDOW`` words repeat.  Of the runs of 25 words in a
window, the one with the smallest hash is its anchor.  Equal windows have equal
anchors wherever they stand, and neighbouring windows mostly share theirs, so
one run in fourteen has to be compared.  Around anchors that several documents
have, whole windows are compared, which gives the maximal repeats.

Hashes of runs travel packed, many in a row, dealt into buckets by hash.
One bucket has to fit a task's memory, so ``spark.sql.shuffle.partitions``
should grow with the corpus.  Of a stretch of one repeated word, whose runs
are all equal, only the first run is sent.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.llm.stored import discard, sent, stored
from certlake.llm.texts import slices, utf8, windows, within, word_hashes
from certlake.sources.tables import read_table

WINDOW = 50
BLOCK = WINDOW // 2
#: Runs that a task gathers before it hands them on.
CHUNK_RUNS = 500_000
#: Bytes of text that a task cuts before it hands them on.
CUT_BYTES = 4_000_000

PACKED_SCHEMA = "bucket int, chunk long, hashes binary, doc_ids binary, places binary"
PLACES_SCHEMA = "chunk long, doc_ids binary, places binary"
HITS_SCHEMA = "doc_id long, starts array<int>"


class Packer:
    """Gathers the runs of some documents and deals them into buckets."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.clear()

    def clear(self) -> None:
        self.runs, self.hashes, self.doc_ids, self.places = 0, [], [], []

    def add(self, doc_ids: np.ndarray, firsts: np.ndarray, hashes: np.ndarray, spots: np.ndarray) -> None:
        """``spots`` are word positions within these documents, rising."""
        owner = np.searchsorted(firsts, spots, "right") - 1
        self.hashes.append(hashes)
        self.doc_ids.append(doc_ids[owner].astype(np.int64))
        self.places.append((spots - firsts[owner]).astype(np.int32))
        self.runs += len(spots)

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.runs:
            return
        runs = [np.concatenate(x) for x in (self.hashes, self.doc_ids, self.places)]
        bucket = ((runs[0] >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.uint16 if self.buckets < 1 << 16 else np.uint32)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        full = np.flatnonzero(np.diff(cuts)).tolist()
        chunk = TaskContext.get().partitionId() << 32 | zlib.crc32(runs[1].tobytes())
        packed = [pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()) for x in (values[order] for values in runs)]
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([chunk] * len(full), pa.int64()), *packed], names=["bucket", "chunk", "hashes", "doc_ids", "places"])
        self.clear()


def _open(table: pa.Table) -> Iterator[np.ndarray]:
    """All runs of a bucket: hashes, ids of their documents, positions there."""
    for name, kind in (("hashes", np.uint64), ("doc_ids", np.int64), ("places", np.int32)):
        yield np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])


def _by_chunk(table: pa.Table, hit: np.ndarray, ids: np.ndarray, places: np.ndarray) -> pa.Table:
    """What was found, in one row for each row of ``table``."""
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in table["doc_ids"]])
    cuts = np.searchsorted(hit, [0, *ends])
    spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
    ids, places = ids[hit], places[hit]
    return pa.table(
        {
            "chunk": table["chunk"],
            "doc_ids": pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
            "places": pa.array([places[a:b].tobytes() for a, b in spans], pa.binary()),
        }
    )


def _by_document(table: pa.Table) -> pa.Table:
    """A chunk's findings from all buckets, in one row for each document."""
    ids, places = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]]) for name, kind in (("doc_ids", np.int64), ("places", np.int32)))
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
    starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(places))
    return pa.table({"doc_id": pa.array(ids[first], pa.int64()), "starts": starts})


def _found(packed: DataFrame, search) -> DataFrame:
    """Search each bucket of packed runs and gather what it finds by document."""
    places = packed.groupBy("bucket").applyInArrow(search, PLACES_SCHEMA)
    return places.groupBy("chunk").applyInArrow(_by_document, HITS_SCHEMA)


def _groups(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, the first of each hash in it, and each entry's hash number."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[order][1:] != hashes[order][:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _shared(table: pa.Table) -> pa.Table:
    """Runs that several documents have."""
    hashes, ids, places = _open(table)
    order, first, number = _groups(hashes)
    several = np.minimum.reduceat(ids[order], first) != np.maximum.reduceat(ids[order], first)
    return _by_chunk(table, np.sort(order[several[number]]), ids, places)


def _seen_before(table: pa.Table) -> pa.Table:
    """Windows that also start in a document with a smaller id."""
    hashes, ids, places = _open(table)
    order, first, number = _groups(hashes)
    later = ids[order] > np.minimum.reduceat(ids[order], first)[number]
    return _by_chunk(table, np.sort(order[later]), ids, places)


def _constant(hashes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Runs that equal the one before them in their text, as in a repeated word."""
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & inside[1:] & inside[:-1]
    return same


def _stretches(same: np.ndarray) -> np.ndarray:
    """For each run, the first of the equal ones that it follows."""
    return np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))


def _extremes(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest (``pick``) of every ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - size + span], values[size - span :])


def _anchors(runs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which runs have the smallest hash in some window of their text."""
    whole, size = within(firsts, WINDOW), WINDOW - BLOCK + 1
    if not len(whole):
        return np.zeros(len(runs), dtype=bool)
    least = np.where(whole, _extremes(runs, size, np.minimum), np.uint64(0))
    return runs == _extremes(np.pad(least, size - 1), size, np.maximum)


def _pack_anchors(buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets)
        for batch in batches:
            texts = utf8(batch.column(1))
            for at, to in slices(texts):
                found, firsts = word_hashes(texts.slice(at, to - at))
                runs = windows(found, BLOCK)
                same = _constant(runs, within(firsts, BLOCK))
                spots = np.unique(_stretches(same)[_anchors(runs, firsts)])
                packer.add(batch.column(0).slice(at, to - at).to_numpy(), firsts, runs[spots], spots)
                if packer.runs > CHUNK_RUNS:
                    yield from packer.rows()
        yield from packer.rows()

    return pack


def _pack_windows(buckets: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(buckets)
        for batch in batches:
            texts = utf8(batch.column(1))
            for at, to in slices(texts):
                found, firsts = word_hashes(texts.slice(at, to - at))
                inside = within(firsts, BLOCK)
                runs = windows(found, BLOCK)
                hits = batch.column(2).slice(at, to - at)
                owner = np.repeat(np.arange(to - at), hits.value_lengths().to_numpy())
                marked = np.zeros(len(runs) + 1, dtype=bool)
                marked[firsts[owner] + hits.flatten().to_numpy()] = True
                # What holds for the first run of a repeated word holds for all.
                same = _constant(runs, inside)
                marked = marked[_stretches(same)]
                before = np.concatenate([[0], np.cumsum(marked & inside)])
                whole = within(firsts, WINDOW)
                near = before[WINDOW - BLOCK + 1 :][: len(whole)] > before[: len(whole)]
                spots = np.flatnonzero(whole & near)
                packer.add(batch.column(0).slice(at, to - at).to_numpy(), firsts, windows(found, WINDOW)[spots], spots)
                if packer.runs > CHUNK_RUNS:
                    yield from packer.rows()
        yield from packer.rows()

    return pack


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Starts of all windows of ``docs`` (doc_id, text) that repeat an earlier document.

    Rows are doc_id and word positions.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    anchors = stored(_found(docs.mapInArrow(_pack_anchors(buckets), PACKED_SCHEMA), _shared), "anchors")
    hits = anchors.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    # Most texts have no such anchor and needn't be shuffled.
    named = docs.join(sent(stored(anchors.select("doc_id").distinct(), "named")), "doc_id", "left_semi")
    marked = named.join(hits, "doc_id").select("doc_id", "text", "starts")
    repeats = stored(_found(marked.mapInArrow(_pack_windows(buckets), PACKED_SCHEMA), _seen_before), "repeats")
    discard(anchors)
    return repeats


def _free_name(taken: list[str], name: str) -> str:
    """``name``, or a longer one if a column is called that."""
    while name in taken:
        name += "_"
    return name


def without_repeats(docs: DataFrame, tidy: bool = False, counts: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller doc_id.  What is left is joined by single spaces;
    a text that loses nothing stays as it is, or with ``tidy`` is joined too.
    Null texts have no words and stay null (``tidy``: empty); rows without
    doc_id lose nothing.  A doc_id that repeats stands for one text.  Other
    columns stay.  With ``counts``, n_words and n_removed come behind them, in
    place of columns that are called so.
    """
    if counts:
        docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    column, own = names.index("text"), _free_name(names, "starts")
    found = repeated_windows(docs)
    starts = found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias(own))
    named = sent(stored(found.select("doc_id").distinct(), "named"))
    more = [F.lit(0).cast("long").alias(c) for c in ("n_words", "n_removed")] if counts else []
    schema = docs.select("*", *more).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small parts, as texts, their copies and what is handed back take memory at once.
        for batch in (whole.slice(at, to - at) for whole in batches for at, to in slices(utf8(whole.column(column)), CUT_BYTES)):
            kept, total, removed = [], [], []
            for text, spots in zip(batch.column(column), batch.column(len(names)), strict=True):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                found = raw.split()
                gone = 0
                if spots.is_valid and len(spots):
                    cover = np.zeros(len(found) + 1, np.int64)
                    at = spots.values.to_numpy()
                    np.add.at(cover, at, 1)
                    np.add.at(cover, np.minimum(at + WINDOW, len(found)), -1)
                    stay = np.cumsum(cover[:-1]) == 0
                    gone = len(found) - int(stay.sum())
                    total.append(len(found))
                    found = list(compress(found, stay))
                else:
                    total.append(len(found))
                removed.append(gone)
                kept.append(b" ".join(found) if gone or tidy else raw if text.is_valid else None)
            columns = [batch.column(i) for i in range(len(names))]
            columns[column] = pa.array(kept, pa.binary()).cast(pa.string())
            if counts:
                columns += [pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    repeating = docs.join(named, "doc_id", "left_semi").join(starts, "doc_id").select(*(docs[c] for c in names), own)
    others = docs.join(named, "doc_id", "left_anti").select(*(docs[c] for c in names), F.lit(None).cast("array<int>").alias(own))
    return repeating.unionAll(others).mapInArrow(cut, schema)


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cut repeated passages out of all documents."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeats(docs, tidy=True).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
