"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, with all their
columns, and its result is stored before the next begins.  The last returns
where every piece of every document lies in the packed sequences.  All of them
take long texts in small batches, also in what the session runs later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from certlake.llm.language import keep_identified, learn_dictionaries
from certlake.llm.near_copies import one_of_each
from certlake.llm.packing import pack_documents
from certlake.llm.repeats import without_repeats
from certlake.llm.stored import discard, limit_batches, stored
from certlake.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as known from those that name it."""
    limit_batches(spark)
    dictionaries = learn_dictionaries(docs)
    if not dictionaries and not docs.isEmpty():
        raise ValueError("no document has both a text and a language to learn from")
    return keep_identified(docs, dictionaries)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    limit_batches(spark)
    return one_of_each(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    limit_batches(spark)
    return without_repeats(docs, counts=False)


def sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4,096 tokens."""
    limit_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", distinct_documents),
    ("repeated-passage removal", distinct_passages),
    ("sequence packing", sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder.

    A stage's result is deleted once the next one is stored.
    """
    (_, first), *others = STAGES
    docs = stored(first(spark, read_table(spark, source_dir, "documents"), source_dir), "stage")
    for _, stage in others:
        before, docs = docs, stored(stage(spark, docs, source_dir), "stage")
        discard(before)
    return docs
