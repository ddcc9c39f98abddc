"""A bigram language model by deleted interpolation.

The probability of a token mixes the maximum-likelihood estimates of its
bigram and of itself with a uniform share.  The mixture depends on how often
the context occurs: each doubling of its count has weights of its own.  They
are learned by expectation maximisation on held-out counts: every training
token is judged by the counts without itself.

Every word is a context of its own.  Texts are numbered once, in chunks of
some million tokens.  A chunk asks for the counts of its different words and
pairs, as packed 64-bit keys dealt into buckets, and scores its texts with the
replies.  So a frequent word costs a bucket one entry for each chunk.
``spark.sql.shuffle.partitions`` sets the number of buckets; a bucket has to
fit a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.llm.stored import stored
from certlake.llm.texts import mix, slices, utf8, words
from certlake.sources.tables import read_table

CHUNK_TOKENS = 2_500_000
#: Hash of the token that ends every text, and precedes it.
END = np.uint64(0x9E3779B97F4A7C15)
#: Set in the keys of words, and not in those of pairs.
WORD_BIT = np.uint64(1)
#: Stands for a null doc_id on the way.
NO_ID = -(1 << 63)
LEVELS = 64
STEPS = 60

TEXTS_SCHEMA = "chunk long, doc_ids binary, train binary, firsts binary, words binary, tokens binary"
KEYS_SCHEMA = "bucket int, chunk long, keys binary, counts binary"
COUNTS_SCHEMA = "chunk long, bucket int, counts binary, n_tokens long, n_words long"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass
class Model:
    """What scoring needs besides the counts."""

    n_tokens: int
    n_words: int
    weights: np.ndarray  # by level of the context's count: bigram, word, uniform


def _level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 in as few bytes each as the largest needs, after that width."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = memoryview(packed.as_buffer()).cast("B")
    return np.frombuffer(data, f"u{data[0]}", offset=1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes with each text's end, and each text's first token."""
    found = words(texts, lower=True)
    return np.insert(found.hashes, found.firsts[1:], END), found.firsts + np.arange(len(found.firsts))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Columns besides the text (which is first), tokens and first tokens of many texts."""
    held: list = []
    n = 0
    for batch in batches:
        texts = utf8(batch.column(0))
        for at, to in slices(texts):
            tokens, firsts = _tokens(texts.slice(at, to - at))
            held.append(([batch.column(i).slice(at, to - at).to_numpy() for i in range(1, batch.num_columns)], tokens, firsts[:-1] + n))
            n += len(tokens)
            if n > CHUNK_TOKENS:
                yield [np.concatenate(x) for x in zip(*(h[0] for h in held), strict=True)], np.concatenate([h[1] for h in held]), np.concatenate([*(h[2] for h in held), [n]])
                held, n = [], 0
    if held:
        yield [np.concatenate(x) for x in zip(*(h[0] for h in held), strict=True)], np.concatenate([h[1] for h in held]), np.concatenate([*(h[2] for h in held), [n]])


def number_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts (text, doc_id, train) with their tokens as numbers of the chunk's words."""
    chunk = TaskContext.get().partitionId() << 33
    for (doc_ids, train), tokens, firsts in _chunks(batches):
        found, numbers = np.unique(tokens, return_inverse=True)
        row = [doc_ids.astype(np.int64).tobytes(), _pack(train), _pack(firsts), found.tobytes(), _pack(numbers)]
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), *(pa.array([x], pa.binary()) for x in row)], names=["chunk", "doc_ids", "train", "firsts", "words", "tokens"])
        chunk += 1


def _starts(keys: np.ndarray) -> np.ndarray:
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new)


class Chunk:
    """A row of numbered texts: its different words and pairs, and their keys."""

    def __init__(self, texts: pa.Table | pa.RecordBatch, row: int = 0):
        self.doc_ids = np.frombuffer(texts["doc_ids"][row].as_buffer(), np.int64)
        self.lengths = np.diff(_unpack(texts["firsts"][row]).astype(np.int64))
        self.train = _unpack(texts["train"][row])
        words, tokens = np.frombuffer(texts["words"][row].as_buffer(), np.uint64), _unpack(texts["tokens"][row])
        # The last text's end precedes the first text like any other.
        pairs = np.roll(tokens, 1).astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= tokens
        #: Tokens by pair, and where each pair starts there.
        self.by_pair = np.argsort(pairs).astype(np.uint32)
        pairs = pairs[self.by_pair]
        self.starts = _starts(pairs)
        pairs = pairs[self.starts]
        self.context, self.word = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
        self.n_words = len(words)
        keys = np.concatenate([words | WORD_BIT, mix(words[self.context] * np.uint64(0xD6E8FEB86659FD93) + words[self.word]) & ~WORD_BIT])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def trained(self) -> np.ndarray:
        """How often each word, and then each pair, occurs in the chunk's training texts."""
        pairs = np.add.reduceat(np.repeat(self.train, self.lengths)[self.by_pair], self.starts, dtype=np.int64)
        return np.concatenate([np.bincount(self.word, pairs, self.n_words).astype(np.int64), pairs])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Add up the values of each text's pairs."""
        owner = np.repeat(np.arange(len(self.lengths), dtype=np.uint32), self.lengths)[self.by_pair]
        return np.bincount(owner, np.repeat(values, np.diff(self.starts, append=len(owner))), len(self.lengths))

    def counts(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Training counts of each pair, its word and its context over all chunks."""
        found = np.empty(len(self.keys), np.int64)
        # Buckets are ranges of keys.
        found[self.order] = np.concatenate([_unpack(replies["counts"][i]) for i in np.argsort(replies["bucket"].to_numpy()).tolist()])
        return found[self.n_words :], found[self.word], found[self.context]


def count_keys(texts: DataFrame, buckets: int) -> DataFrame:
    """For each chunk and bucket, the training counts of the chunk's keys there.

    One row of each bucket also has its numbers of training tokens and words.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row)
                trained = chunk.trained()[chunk.order]
                cuts = np.searchsorted((chunk.keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cuts)).tolist()
                columns = [
                    pa.array(full, pa.int32()),
                    pa.array([batch["chunk"][row].as_py()] * len(full), pa.int64()),
                    pa.array([chunk.keys[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
                    pa.array([_pack(trained[cuts[b] : cuts[b + 1]]) for b in full], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["bucket", "chunk", "keys", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["keys"]]
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(which, np.concatenate([_unpack(x) for x in table["counts"]])).astype(np.int64)
        words = counts[found & WORD_BIT == WORD_BIT]
        replies = np.split(counts[which], np.cumsum([len(x) for x in keys])[:-1])
        others = [0] * (len(keys) - 1)
        return pa.table(
            {
                "chunk": table["chunk"],
                "bucket": table["bucket"],
                "counts": pa.array([_pack(x) for x in replies], pa.binary()),
                "n_tokens": pa.array([int(words.sum()), *others], pa.int64()),
                "n_words": pa.array([int((words > 0).sum()), *others], pa.int64()),
            }
        )

    return texts.mapInArrow(deal, KEYS_SCHEMA).groupBy("bucket").applyInArrow(merge, COUNTS_SCHEMA)


def _with_counts(texts: DataFrame, counts: DataFrame, use, schema: str) -> DataFrame:
    """Apply ``use`` to each chunk of texts and the counts of its keys."""
    return texts.groupBy("chunk").cogroup(counts.select("chunk", "bucket", "counts").groupBy("chunk")).applyInArrow(use, schema)


def learn_weights(texts: DataFrame, counts: DataFrame, n_tokens: int, n_words: int) -> np.ndarray:
    """Mixture weights for each level of context frequency."""

    def tally(texts: pa.Table, replies: pa.Table) -> pa.Table:
        """Tokens by level and by both estimates, all without the token, in quarter powers of two."""
        chunk = Chunk(texts)
        times = chunk.trained()[chunk.n_words :]
        n_pair, n_word, context = (x[times > 0] for x in chunk.counts(replies))
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = [np.where(a > 1, np.round(4 * np.log2((a - 1) / (b - 1))), -999).astype(np.int64) for a, b in ((n_pair, context), (n_word, np.full(len(n_word), n_tokens)))]
        cell = (_level(context - 1).astype(np.int64) * 1000 - logs[0]) * 1000 - logs[1]
        cells, which = np.unique(cell, return_inverse=True)
        return pa.table({"cell": cells, "n": np.bincount(which, times[times > 0], len(cells)).astype(np.int64)})

    found = _with_counts(texts, counts, tally, "cell long, n long")
    cells = stored(found.groupBy("cell").agg(F.sum("n").alias("n")), "held-out-counts").toPandas()  # as many as the grid has at most
    cell, n = cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64)
    level, pair, word = cell // 1_000_000, cell // 1000 % 1000, cell % 1000
    estimates = np.stack([np.where(pair == 999, 0, 2.0 ** (-pair / 4)), np.where(word == 999, 0, 2.0 ** (-word / 4)), np.full(len(cell), 1 / (n_words + 1))], axis=1)
    weights = np.full((LEVELS + 1, 3), 1 / 3)
    for _ in range(STEPS):
        share = weights[level] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(level, share[:, i], LEVELS + 1) for i in range(3)], axis=1)
        weights = (total + 1e-3) / (total + 1e-3).sum(axis=1, keepdims=True)
    # A context that was never seen has no bigrams.
    weights[0] = [0, *weights[0, 1:] / weights[0, 1:].sum()]
    for empty in np.setdiff1d(np.arange(1, LEVELS + 1), level).tolist():
        weights[empty] = weights[empty - 1]
    return weights


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text) where ``train`` holds, and score all.

    Returns a row for each row: doc_id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (each token's log10 frequency with one
    added to all counts) and score (the text's log10 probability).  A null
    text is empty and has only its end.  Repeated rows count and score each;
    without training rows every token has the same probability.
    """
    known = F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_id")
    numbered = docs.select("text", known, F.coalesce(train, F.lit(False)).cast("int").alias("train")).mapInArrow(number_texts, TEXTS_SCHEMA)
    texts = stored(numbered, "numbered-texts")
    counts = stored(count_keys(texts, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), "counts")
    n_tokens, n_words = (x or 0 for x in counts.agg(F.sum("n_tokens"), F.sum("n_words")).first())
    model = Model(n_tokens, n_words, learn_weights(texts, counts, n_tokens, n_words) if n_tokens else np.tile([0.0, 0.0, 1.0], (LEVELS + 1, 1)))

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk(texts)
        n_pair, n_word, context = chunk.counts(replies)
        mixed = model.weights[_level(context)]
        likely = mixed[:, 0] * n_pair / np.maximum(context, 1) + mixed[:, 1] * n_word / max(model.n_tokens, 1) + mixed[:, 2] / (model.n_words + 1)
        base = np.log10((n_word + 1) / (model.n_tokens + model.n_words + 1))
        known, base, full = (chunk.sums(x) for x in (n_word > 0, base, np.log10(likely)))
        return pa.table({"doc_id": chunk.doc_ids, "n_tokens": chunk.lengths, "n_known": known.astype(np.int64), "base_score": base, "score": full})

    return _with_counts(texts, counts, score, SCORE_SCHEMA).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them.

    A document is held out when the CRC-32 of its id leaves 2 on division by 7.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, source_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
