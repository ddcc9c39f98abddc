"""Find passages of benchmark items inside training documents.

The documents of a partition are gathered into shards of about a million words,
and each shard gets a full-text index (``fm_index``).  Every run of some words of
an item is looked up in every shard.  Where runs occur, their words are merged
into spans that can be cut out of the document.

The items are looked up in blocks of bounded size, so a benchmark of any length
can be checked; one stored index serves all blocks, and further benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.llm.fm_index import FullTextIndex
from certlake.llm.stored import stored
from certlake.llm.texts import raw_bytes, slices, utf8, word_hashes
from certlake.sources.tables import read_table

PHRASE_WORDS = 10
SHARD_WORDS = 1 << 20
#: A longer document is indexed in several parts, which overlap by a phrase.
PART_WORDS = 1 << 19
#: Bytes of benchmark texts that are looked up at a time.
BLOCK_BYTES = 16_000_000

INDEX_SCHEMA = (
    "n int, vocabulary binary, shifts binary, levels binary, known binary, samples binary, "
    "first binary, row binary, skipped binary, own binary, doc_ids array<long>"
)
FOUND_SCHEMA = "row long, doc_id long, parts int, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
_TYPES = [np.uint64, np.int32, np.uint64, np.uint64, np.int32, np.int64, np.int64, np.int64, np.int64]

#: ASCII digits and letters and all other characters make words.
_SEPARATOR = np.ones(128, dtype=bool)
_SEPARATOR[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128][_SEPARATOR] = 32


def phrase_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of ``texts``, and each text's first."""
    data, offsets = raw_bytes(texts)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(_PLAIN[data])]
    return word_hashes(pa.Array.from_buffers(pa.large_string(), len(texts), buffers), lower=True)


class _Shard:
    """Gathers parts of documents until they fill an index."""

    def __init__(self, size: int):
        self.overlap = size - 1
        self.clear()

    def clear(self) -> None:
        self.filled, self.parts, self.doc_ids = 0, [], []

    def add(self, hashes: np.ndarray, firsts: np.ndarray, rows: np.ndarray, doc_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        """Take the words of some documents; gives an index whenever one is full."""
        counts = np.diff(firsts)
        for at, to in self._runs(counts):
            if counts[at] > PART_WORDS:
                for skipped in range(0, int(counts[at]), PART_WORDS):
                    start = int(firsts[at]) + skipped
                    own = min(PART_WORDS, int(counts[at]) - skipped)
                    stop = min(start + own + self.overlap, int(firsts[to]))
                    yield from self._take(hashes[start:stop], np.array([0, stop - start]), rows[at:to], doc_ids.slice(at, to - at), skipped, own)
            else:
                yield from self._take(hashes[firsts[at] : firsts[to]], firsts[at : to + 1] - firsts[at], rows[at:to], doc_ids.slice(at, to - at), 0, None)

    @staticmethod
    def _runs(counts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of documents that fit a shard, and single longer ones."""
        at, ends = 0, np.cumsum(counts + 1)
        while at < len(counts):
            room = (int(ends[at - 1]) if at else 0) + PART_WORDS
            to = max(at + 1, int(np.searchsorted(ends, room, "right")))
            yield at, to
            at = to

    def _take(self, hashes: np.ndarray, firsts: np.ndarray, rows: np.ndarray, doc_ids: pa.Array, skipped: int, own: int | None) -> Iterator[pa.RecordBatch]:
        if self.filled + len(hashes) + len(rows) > SHARD_WORDS:
            yield from self.index()
        counts = np.diff(firsts)
        spread = np.zeros(len(hashes) + len(rows), np.uint64)
        spread[np.arange(len(hashes)) + np.repeat(np.arange(len(rows)), counts)] = hashes
        owned = counts if own is None else np.array([own])
        self.parts.append((spread, self.filled + firsts[:-1] + np.arange(len(rows)), rows, np.full(len(rows), skipped), owned))
        self.doc_ids.append(doc_ids)
        self.filled += len(spread)

    def index(self) -> Iterator[pa.RecordBatch]:
        if self.parts:
            hashes, first, rows, skipped, own = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            doc_ids = pa.chunked_array(self.doc_ids).combine_chunks()
            self.clear()
            found = FullTextIndex.build(hashes, np.append(first[1:], len(hashes)) - 1)
            arrays = [found.vocabulary, found.shifts, found.levels, found.known, found.samples, first, rows, skipped, own]
            columns = [pa.array([found.n], pa.int32()), *(pa.array([np.ascontiguousarray(x, t).data], pa.binary()) for x, t in zip(arrays, _TYPES, strict=True))]
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids))
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def index_documents(docs: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Full-text indexes of ``docs`` (doc_id, text), for phrases of up to ``size`` words.

    Every row is in the index, also if its doc_id or text is null or repeats.
    The indexes are stored, so that any number of searches can read them.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, row = _Shard(size), TaskContext.get().partitionId() << 33
        for batch in batches:
            texts, doc_ids = utf8(batch.column(1)), batch.column(0).cast(pa.int64())
            for at, to in slices(texts):
                yield from shard.add(*phrase_words(texts.slice(at, to - at)), np.arange(row, row + to - at), doc_ids.slice(at, to - at))
                row += to - at
        yield from shard.index()

    return stored(docs.select("doc_id", "text").mapInArrow(build, INDEX_SCHEMA), "index")


class Phrases:
    """The different runs of ``size`` words of some items, and who has them."""

    def __init__(self, item_ids: list, texts: list[str | None], size: int):
        hashes, firsts = phrase_words(utf8(pa.array(texts, pa.string())))
        counts = np.diff(firsts)
        starts = np.maximum(counts - size + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(counts)), starts)
        begin = firsts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(starts) - starts, starts)
        lengths = np.minimum(counts, size)[owner]
        place = np.arange(size) - (size - lengths[:, None])
        padded = np.append(hashes, np.uint64(0))
        rows = np.where(place >= 0, padded[np.where(place >= 0, begin[:, None] + place, 0)], np.uint64(0))
        both = np.column_stack([rows, lengths.astype(np.uint64)])
        both, number = np.unique(both, axis=0, return_inverse=True)
        self.words, self.lengths = both[:, :-1], both[:, -1].astype(np.int64)
        order = np.argsort(number.reshape(-1), kind="stable")
        self.owners = owner[order]
        self.firsts = np.searchsorted(number.reshape(-1)[order], np.arange(len(both) + 1))
        self.item_ids = np.array([None if x is None else str(x) for x in item_ids], dtype=object)

    def items(self, phrases: np.ndarray) -> list[str]:
        """Ids of the items that have any of these phrases."""
        owners = np.unique(np.concatenate([self.owners[self.firsts[p] : self.firsts[p + 1]] for p in phrases]))
        return sorted({x for x in self.item_ids[owners] if x is not None})


def _spans(covered: np.ndarray) -> np.ndarray:
    """Starts and ends of the covered stretches."""
    return np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


def _search(phrases: Phrases, size: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                n = batch.column(0)[number].as_py()
                arrays = [np.frombuffer(batch.column(i + 1)[number].as_buffer(), t) for i, t in enumerate(_TYPES)]
                index, (first, rows, skipped, own) = FullTextIndex(n, *arrays[:5]), arrays[5:]
                low, high = index.ranges(phrases.words, phrases.lengths)
                hit = np.flatnonzero(high > low)
                edges, pairs = np.zeros(n + 1, np.int64), [np.zeros((0, 2), np.int64)]
                for which, places in index.locate(low[hit], high[hit]):
                    which = hit[which]
                    edges += np.bincount(places, minlength=n + 1) - np.bincount(places + phrases.lengths[which], minlength=n + 1)
                    owner = np.searchsorted(first, places, "right") - 1
                    pairs.append(np.unique(np.column_stack([owner, which]), axis=0))
                spans = _spans(np.cumsum(edges[:-1]) > 0)
                owner = np.searchsorted(first, spans[:, 0], "right") - 1
                moved = spans - first[owner, None] + skipped[owner, None]
                pairs = np.unique(np.concatenate(pairs), axis=0)
                cuts = np.searchsorted(pairs[:, 0], np.arange(len(first) + 1))
                items = [phrases.items(pairs[a:b, 1]) if b > a else [] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                offsets = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32))
                found = pa.StructArray.from_arrays([pa.array(moved[:, 0]), pa.array(moved[:, 1])], names=["start", "stop"])
                parts = 1 + ((skipped > 0) | (own == PART_WORDS))
                columns = [pa.array(rows), batch.column(len(_TYPES) + 1)[number].values, pa.array(parts, pa.int32()), pa.array(own), pa.ListArray.from_arrays(offsets, found), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "parts", "n_words", "spans", "items"])

    return search


def _merge(table: pa.Table) -> pa.Table:
    """One row for a document from what was found in its parts and by blocks of items."""
    spans = np.array([(s["start"], s["stop"]) for x in table["spans"].to_pylist() for s in x], np.int64).reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > ends[:-1])[: len(spans)]
    merged = [{"start": a, "stop": b} for a, b in zip(spans[new, 0].tolist(), ends[np.append(new[1:], True)[: len(spans)]].tolist(), strict=True)]
    items = sorted({i for x in table["items"].to_pylist() for i in x})
    words = sum(table["n_words"].to_pylist())
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])), pa.list_(pa.string())]
    values = [table["row"][0].as_py(), table["doc_id"][0].as_py(), 1, words, merged, items]
    return pa.table([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=["row", "doc_id", "parts", "n_words", "spans", "items"])


def _blocks(items: DataFrame) -> Iterator[tuple[list, list]]:
    """The items' ids and texts, a bounded number of bytes at a time."""
    items = items.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [r[0] for r in rows], [r[1] for r in rows]


def find_items(index: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Where the texts of ``items`` (item_id, text) occur in indexed documents.

    An item occurs where ``size`` of its consecutive words do, or all, if it has
    fewer.  Returns for each row of the documents doc_id, n_words, spans (word positions from
    start up to stop, apart from each other and rising) and items (ids as text,
    rising, each once).  Items without words occur nowhere; those without
    an id add spans only.
    """
    found = []
    for ids, texts in _blocks(items):
        # Every block sees all words; the first counts them.
        words = F.lit(0).cast("long") if found else F.col("n_words")
        searched = index.mapInArrow(_search(Phrases(ids, texts, size), size), FOUND_SCHEMA)
        found.append(stored(searched.withColumn("n_words", words), "occurrences"))
    rows = reduce(DataFrame.unionAll, found)
    several = F.lit(len(found) > 1) | (F.col("parts") > 1)
    merged = rows.where(several).groupBy("row").applyInArrow(_merge, FOUND_SCHEMA)
    return rows.where(~several).unionAll(merged).drop("parts", "row")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check all documents for passages of ten words from the benchmark."""
    found = find_items(index_documents(read_table(spark, source_dir, "documents")), read_table(spark, source_dir, "benchmark"))
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
