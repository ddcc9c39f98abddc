"""Word-level BPE with a memory-mapped lexicon of frequent words.

The corpus' most frequent words are compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the number of words skipped
on the way through it numbers each word, which gives its token ids.  Spark
ships the file to every executor, whose workers map it and so share its pages.
A word outside the lexicon is merged exactly, by the tokenizer's own merges.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.llm.stored import discard, stored
from certlake.llm.subwords import Pieces, SubwordEncoder, encoder, gather, split
from certlake.llm.texts import slices, utf8
from certlake.session import scratch_dir
from certlake.sources.tables import read_table

#: Frequent words kept in the lexicon; it bounds the file, not what is encoded.
LEXICON_WORDS = 65_536


def compile_words(words: Iterable[str], ids: dict[str, list[int]]) -> bytes:
    """The transducer of sorted, different words as one block of bytes.

    Layout: eight 64-bit counts, then transition keys (state and character),
    their targets and skipped words, final states, and each word's ids.
    """
    registry: dict[tuple, int] = {}
    keys: list[int] = []
    targets: list[int] = []
    skips: list[int] = []
    finals: list[bool] = []
    sizes: list[int] = []

    def settle(node: list) -> int:
        """Number of the state that equals ``node``, made if it is new."""
        final, arcs = node
        signature = (final, *arcs)
        if signature not in registry:
            state = registry[signature] = len(finals)
            finals.append(final)
            skipped = int(final)
            for char, target in arcs:
                keys.append(state << 32 | char)
                targets.append(target)
                skips.append(skipped)
                skipped += sizes[target]
            sizes.append(skipped)
        return registry[signature]

    ordered, previous = [], ""
    path: list[list] = [[False, []]]
    for word in words:
        ordered.append(word)
        shared = len(os.path.commonprefix([previous, word]))
        for depth in range(len(previous), shared, -1):
            path[depth - 1][1].append((ord(previous[depth - 1]), settle(path.pop())))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    for depth in range(len(previous), 0, -1):
        path[depth - 1][1].append((ord(previous[depth - 1]), settle(path.pop())))
    root = settle(path[0])

    order = np.argsort(np.array(keys, np.int64))
    lengths = [len(ids[w]) for w in ordered]
    parts = [
        np.array(keys, np.int64)[order],
        np.array(targets, np.int64)[order],
        np.array(skips, np.int64)[order],
        np.array(finals, np.int64),
        np.cumsum([0, *lengths], dtype=np.int64),
        np.array([i for w in ordered for i in ids[w]], np.int64),
    ]
    return np.array([root, len(ordered), *map(len, parts)], "<i8").tobytes() + b"".join(x.astype("<i8").tobytes() for x in parts)


class Lexicon:
    """A compiled transducer, mapped from its file."""

    def __init__(self, data: np.ndarray):
        self.root, self.n_words = int(data[0]), int(data[1])
        cuts = 8 + np.cumsum([0, *data[2:8]])
        self.keys, self.targets, self.skips, self.finals, self.offsets, self.ids = (data[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, "<i8", "r"))

    def numbers(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word ``codes[start:end]``, -1 if it isn't here.

        All words walk the transducer together, a character at a time.
        """
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        going = np.arange(len(starts))
        state = np.full(len(starts), self.root)
        number = np.zeros(len(starts), np.int64)
        at = starts.copy()
        while len(going):
            over = at == ends[going]
            accepted = over & (self.finals[state] == 1)
            found[going[accepted]] = number[accepted]
            going, state, number, at = (x[~over] for x in (going, state, number, at))
            keys = state << 32 | codes[at].astype(np.int64)
            arc = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            there = self.keys[arc] == keys
            going, at, arc = going[there], at[there] + 1, arc[there]
            state, number = self.targets[arc], number[there] + self.skips[arc]
        return found


class LexiconEncoder(SubwordEncoder):
    """Looks new words up in the lexicon first and merges only the others."""

    def __init__(self, tokenizer: str, lexicon: Lexicon):
        self.lexicon = lexicon
        super().__init__(tokenizer)

    def learn(self, pieces: Pieces, hashes: np.ndarray, samples: np.ndarray) -> None:
        number = self.lexicon.numbers(pieces.codes, pieces.starts[samples], pieces.ends[samples])
        known = number >= 0
        starts = self.lexicon.offsets[number[known]]
        lengths = self.lexicon.offsets[number[known] + 1] - starts
        self.add(hashes[known], gather(self.lexicon.ids, starts, lengths).astype(np.uint32), lengths)
        super().learn(pieces, hashes[~known], samples[~known])


def word_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """How often each word of the tokenizer's splitting occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = 0
        own = encoder(tokenizer)

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

        for batch in batches:
            texts = utf8(batch.column(0))
            for at, to in slices(texts):
                pieces = split(texts.slice(at, to - at), own.words_only, own.added)
                coded = pa.array(pieces.hashes).dictionary_encode()
                which = coded.indices.to_numpy()
                samples = np.zeros(len(coded.dictionary), np.int64)
                samples[which] = np.arange(len(which))
                held.append(pa.table({"word": pieces.strings(samples), "n": np.bincount(which, minlength=len(samples))}))
                rows += len(samples)
                if rows > 1_000_000:
                    held = [merged()]
                    rows = 0
        if held:
            yield from merged().cast(pa.schema([("word", pa.string()), ("n", pa.int64())])).to_batches(max_chunksize=50_000)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[str]:
    """The most frequent words of the stored table ``counts`` (word, n), at most ``most``.

    Words of one frequency are taken together or not at all.  The driver sees
    how many words have each frequency, and then only the words taken.
    """
    room, least = most, None
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        room -= row.words
        if room < 0:
            break
        least = row.n
    return [] if least is None else sorted(row.word for row in counts.where(F.col("n") >= least).select("word").collect())


def build_lexicon(docs: DataFrame, tokenizer: str, most: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of ``docs``; returns the shipped file's name.

    At most ``most`` words come to the driver.
    """
    spark = docs.sparkSession
    counts = stored(word_counts(docs, tokenizer).where("word <> ''"), "words")
    words = frequent_words(counts, most)
    discard(counts)
    own = encoder(tokenizer)
    data = compile_words(words, {w: own.merge(w) for w in words})
    folder = scratch_dir(spark, "lexicon")
    name = f"{folder.rpartition('/')[2]}.bin"  # Spark ships a file name only once
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


_opened: dict[tuple[str, str], LexiconEncoder] = {}


def encode_and_decode(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Adds ``ids`` (array<int>) and ``decoded`` to ``docs`` (doc_id, text); null
    texts count as empty.  Repeated rows stay.
    """

    def rows(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, tokens: memoryview, bounds: np.ndarray) -> pa.RecordBatch:
        decoded = [bytes(tokens[a:b]).decode() for a, b in bounds.tolist()]
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
        return pa.RecordBatch.from_arrays([doc_ids, lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])

    return _coded(docs, tokenizer, lexicon, rows, "doc_id long, ids array<int>, decoded string")


def digests(docs: DataFrame, tokenizer: str, lexicon: str) -> DataFrame:
    """As ``encode_and_decode``, but only counts and SHA-256 sums leave the workers."""

    def rows(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, tokens: memoryview, bounds: np.ndarray) -> pa.RecordBatch:
        raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
        spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        return pa.RecordBatch.from_arrays(
            [
                doc_ids,
                pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in spans], pa.string()),
                pa.array([hashlib.sha256(tokens[a:b]).hexdigest() for a, b in bounds.tolist()], pa.string()),
            ],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return _coded(docs, tokenizer, lexicon, rows, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(docs: DataFrame, tokenizer: str, lexicon: str, rows, schema: str) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (tokenizer, lexicon) not in _opened:
            _opened[tokenizer, lexicon] = LexiconEncoder(tokenizer, Lexicon.open(SparkFiles.get(lexicon)))
        own = _opened[tokenizer, lexicon]
        for batch in batches:
            for at, ids, offsets in own.encode(batch.column(1)):
                tokens, bounds = own.decode(ids, offsets)
                yield rows(batch.column(0).slice(at, len(offsets) - 1).cast(pa.int64()), ids, offsets, tokens, bounds)

    return docs.select("doc_id", "text").mapInArrow(code, schema)


def word_codec_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the word-level vocabulary."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, source_dir, "documents")
    return digests(docs, tokenizer, build_lexicon(docs, tokenizer))
