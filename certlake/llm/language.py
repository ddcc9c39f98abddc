"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For each
language a raw-content dictionary is filled from labelled texts; a text is cut
into chunks, every chunk is compressed with each dictionary, and the language
with the fewest bytes over the whole text wins.  Cutting matters: in one long
stream a text would soon be coded from its own past, whatever the dictionary.

A close call is decided on short pieces that leave no gaps, whose sizes tell more
about a short or repetitive text.  A text is rejected when it has no letter or
when the best two languages stay too close to tell apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certlake.sources.tables import read_table

#: The labelled sample that a dictionary is filled from, for each language.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 400
DICTIONARY_BYTES = 110_000

CHUNK_BYTES = 1_000
PIECE_BYTES = 48
PIECES = 64
LEVEL = 5

#: Least share by which the second language must be longer than the first.
MARGIN = 0.001

UNKNOWN = "und"

SCHEMA = "doc_id long, lang_pred string, score double, margin double, rejected boolean"


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw-content dictionaries by language from ``labelled`` (doc_id, text, lang).

    The language with most texts comes first.  Of each, ``SAMPLE_TEXTS`` texts
    are taken in a hashed, reproducible order, and ``SAMPLE_CHARS`` characters
    from the middle of each, so what comes to the driver is bounded.  Null
    languages and texts are left out.
    """
    usable = labelled.where("lang is not null and text is not null")
    middle = F.greatest(F.lit(1), ((F.length("text") - SAMPLE_CHARS) / 2).cast("int") + 1)
    sample = usable.select("lang", F.lower(F.substr("text", middle, F.lit(SAMPLE_CHARS))).alias("text"), F.xxhash64("doc_id").alias("order"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    found: dict[str, list[str]] = {}
    for row in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect():
        found[row.lang] = []
    for row in sample.withColumn("first", first).where(F.col("first") <= SAMPLE_TEXTS).orderBy("lang", "first").collect():
        found[row.lang].append(row.text)
    return {lang: " ".join(texts).encode()[:DICTIONARY_BYTES] for lang, texts in found.items()}


class Identifier:
    """Compares texts with the dictionaries; made anew in each task."""

    def __init__(self, dictionaries: dict[str, bytes]):
        import zstandard

        self.coders = []
        for content in dictionaries.values():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            self.coders.append(zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False, write_dict_id=False).compress)

    def _compare(self, chunks: list[memoryview]) -> tuple[int, float]:
        sizes = [sum(len(coder(x)) for x in chunks) for coder in self.coders]
        best = int(np.argmin(sizes))
        others = sizes[:best] + sizes[best + 1 :]
        return best, min(others) / sizes[best] - 1 if others else 1.0

    def predict(self, texts: pa.Array, margin: float) -> tuple[np.ndarray, np.ndarray]:
        """Number of each text's language, -1 for none, and the margin it won by."""
        texts = pc.utf8_lower(pc.fill_null(texts, ""))
        best, gaps = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.coders:
            return best, gaps
        for row in np.flatnonzero(pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)).tolist():
            data = memoryview(texts[row].as_buffer())
            # Even chunks, so that no short rest blurs the comparison.
            size = -(-len(data) // -(-len(data) // CHUNK_BYTES))
            best[row], gaps[row] = self._compare([data[i : i + size] for i in range(0, len(data), size)])
            if gaps[row] <= margin:
                step = min(PIECE_BYTES, max(1, len(data) // PIECES))
                best[row], gaps[row] = self._compare([data[i : i + PIECE_BYTES] for i in range(0, len(data), step)])
        return best, gaps


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Predict the language of each text of ``docs`` (doc_id, text).

    ``lang_pred`` is a language of ``dictionaries``, or ``und`` for a text that
    is null or has no letter, or if there are no dictionaries.  ``score`` is 0
    to 1: how sure the choice is, with one half at the rejection margin.  Ties
    go to the earlier dictionary, and are rejected.  Texts count whole;
    repeated rows stay.
    """
    names = np.array([*dictionaries, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Identifier(dictionaries)
        for batch in batches:
            best, gaps = own.predict(batch.column(1), margin)
            columns = [
                batch.column(0).cast(pa.int64()),
                pa.array(names[best], pa.string()),
                pa.array(gaps / (gaps + margin + 1e-12)),
                pa.array(gaps),
                pa.array((best < 0) | (gaps <= margin)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "margin", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(predict, SCHEMA)


def keep_identified(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``identify`` doesn't reject."""
    column = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Identifier(dictionaries)
        for batch in batches:
            best, gaps = own.predict(batch.column(column), margin)
            yield batch.filter(pa.array((best >= 0) & (gaps > margin)))

    return docs.mapInArrow(keep, docs.schema)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them.

    A document is held out when the CRC-32 of its id leaves 2 on division by 4.
    """
    docs = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")
