"""All stages of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_words string, starts string"
WORDS = {
    "en": "the house stands near a river and many people walk there when it rains again".split(),
    "de": "das haus steht am fluss und viele leute gehen dort wenn es wieder regnet heute".split(),
}


def text(lang: str, seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [f"{w}{x}" if x < 12 else w for w, x in zip(rng.choice(WORDS[lang], n), rng.integers(0, 40, n), strict=True)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = {i: text("en" if i % 2 else "de", i, 150) for i in range(1, 30)}
    shared = text("en", 99, 60)
    texts[31], texts[33] = text("en", 31, 90) + shared, shared + text("en", 33, 90)
    texts[35] = [*texts[5][:70], "changed", *texts[5][71:]]
    found = [(i, " ".join(t), "en" if i % 2 else "de", "own", "own") for i, t in texts.items()]
    return [*found, (40, None, "en", "own", "own"), (41, "12 -- 34", None, "own", "own"), (42, "", "de", "own", "own")]


def test_stages(spark, rows):
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r.n_words == r.starts == "own" for r in kept[name].values())
    languages, copies, passages = kept.values()
    assert set(languages) == {r[0] for r in rows} - {40, 41, 42}
    assert set(copies) == set(languages) - {35}
    originals = {r[0]: r[1] for r in rows}
    assert {i: r.text for i, r in passages.items()} == {i: " ".join(originals[i].split()[60:]) if i == 33 else originals[i] for i in copies}


def test_whole_run(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {r[0] for r in rows} - {35, 40, 41, 42}


def test_documents_without_languages(spark, rows):
    nameless = spark.createDataFrame([(*r[:2], None, *r[3:]) for r in rows], SCHEMA)
    with pytest.raises(ValueError, match="language"):
        corpus_pipeline.identified(spark, nameless, "")


def test_python_gets_small_batches(spark, rows):
    """However long the texts are, a worker holds few of them at once."""
    corpus_pipeline.identified(spark, spark.createDataFrame(rows, SCHEMA), "")
    long = spark.range(24, numPartitions=1).selectExpr("repeat('word ', 200000) AS text")
    sizes = long.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long")
    assert max(r.bytes for r in sizes.collect()) < 6_000_000
