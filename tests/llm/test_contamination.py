"""Benchmark passages in documents, against a plain search on rows made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest

from certlake.llm import contamination
from certlake.llm.fm_index import FullTextIndex, numbered, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plainly(text: str | None, items: list[tuple], size: int) -> tuple:
    """Number of words, spans and item ids, by trying every position."""
    found, covered, ids = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        n = min(size, len(own))
        for phrase in {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else ():
            for at in range(len(found) - n + 1):
                if tuple(found[at : at + n]) == phrase:
                    covered |= set(range(at, at + n))
                    ids |= {str(item_id)} - {"None"}
    spans = [(min(run), max(run) + 1) for run in np.split(np.array(sorted(covered), int), np.flatnonzero(np.diff(sorted(covered)) > 1) + 1) if len(run)]
    return len(found), spans, sorted(ids)


def passage(seed: int, n: int, letters: int = 40) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, letters, n))


def test_suffix_order_with_long_repeats():
    rng = np.random.default_rng(3)
    codes = np.concatenate([[1] * 700, [0], [1] * 500, [0], np.tile(rng.integers(1, 4, 90), 5), [0], [0], rng.integers(1, 3, 400), [0]])
    # Every end differs from the others, in the order of their places.
    keys = [tuple((1, int(c)) if c else (0, at + i) for i, c in enumerate(codes[at : at + 1300])) for at in range(len(codes))]
    assert suffix_order(codes).tolist() == sorted(range(len(codes)), key=keys.__getitem__)


def test_numbers_of_hashes_that_differ_in_low_bits():
    hashes = np.array([8, 7, 8, 7, 1 << 40, 7], np.uint64)
    found, codes = numbered(hashes)
    assert found.tolist() == [7, 8, 1 << 40] and codes.tolist() == [2, 1, 2, 1, 3, 1]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 5, 3000).astype(np.uint64)
    ends = np.append(np.sort(rng.choice(2999, 40, replace=False)), 2999)
    index = FullTextIndex.build(hashes, ends)
    phrases = rng.integers(0, 6, (60, 4)).astype(np.uint64)
    lengths = rng.integers(1, 5, 60)
    low, high = index.ranges(phrases, lengths)
    got = sorted((int(w), int(p)) for which, places in index.locate(low, high) for w, p in zip(which, places, strict=True))
    closed = set(ends.tolist())
    want = [
        (i, at)
        for i, n in enumerate(lengths.tolist())
        for at in range(3000 - n + 1)
        if (hashes[at : at + n] == phrases[i, 4 - n :]).all() and not closed & set(range(at, at + n))
    ]
    assert got == want


@pytest.fixture(scope="module")
def cases() -> tuple[list[tuple], list[tuple]]:
    item, long = passage(1, 30), passage(2, 60, 500)
    items = [(7, item), (10, item.upper()), (9, "One, two; THREE"), (None, "nameless words"), (3, None), (4, " -- "), (8, "日本 été"), (7, "another text of item seven")]
    texts = [
        None, "", "...", "one", "zero one-two\nthree one two three", item, item[:-4], " ".join(item.split()[:10]), " ".join(item.split()[:9]),
        f"before {item} between {item} after", "nameless words", "x 日本 été x", long, "another text of item seven",
    ]
    return [(i if i else None, t, "own", "own") for i, t in enumerate([*texts, texts[5]])], items


def found(spark, rows: list[tuple], items: list[tuple], size: int = 10) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, spans string").repartition(2)
    index = contamination.index_documents(docs, size)
    got = contamination.find_items(index, spark.createDataFrame(items, "item_id long, text string"), size)
    assert got.columns == ["doc_id", "n_words", "spans", "items"]
    return sorted(((r.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in got.collect()), key=str)


@pytest.mark.parametrize("size", [10, 4])
def test_spans_and_items(spark, cases, size):
    rows, items = cases
    assert found(spark, rows, items, size) == sorted(((r[0], *plainly(r[1], items, size)) for r in rows), key=str)


def test_benchmark_in_several_blocks(spark, cases, monkeypatch):
    rows, items = cases
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    assert found(spark, rows, items) == sorted(((r[0], *plainly(r[1], items, 10)) for r in rows), key=str)


def test_document_longer_than_an_index(spark):
    item = " ".join(f"q{i}" for i in range(12))
    filler = "of the " * (contamination.PART_WORDS // 2 - 3)
    text = f"{item} {filler[:-84]}{item} {filler}{item}"
    assert found(spark, [(1, text, "", "")], [(5, item)]) == [(1, *plainly_long(text, item), ["5"])]


def plainly_long(text: str, item: str) -> tuple:
    marks = text.replace(item, "@ " * 12).split()
    at = [i for i, w in enumerate(marks) if w == "@"]
    return len(marks), [(i, i + 12) for i in at[::12]]


def test_empty_tables(spark, cases):
    assert found(spark, [], cases[1]) == []
    assert found(spark, [(1, "a b", "", "")], []) == [(1, 2, [], [])]
