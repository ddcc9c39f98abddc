"""Corpus operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from certlake.llm import fingerprints, language, language_model, lexicon, near_copies, packing, repeats, sharding, subwords, texts, token_blocks, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, note string"


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def passage(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [f"w{x}" for x in rng.integers(0, 3000, n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Null, empty, very short and long texts, copies, near copies and shared passages."""
    base, shared = passage(1, 120), passage(2, 70)
    near = [*base[:60], "other", *base[61:]]
    nearer = [*near[:20], "again", *near[21:]]
    texts = [
        None, "", " \t\n", "one", "One two", "one two", "It's  we'll\n\n x 'S don't <|endoftext|> é 日本語 12",
        " ".join(base), " ".join(near), " ".join(nearer), " ".join(base).upper(), " ".join(base),
        " ".join([*passage(3, 30), *shared, *passage(4, 30)]), "\n".join([*passage(5, 9), *shared]), " ".join(shared[:50]), " ".join(shared[:49]),
        "of " * 130, "of " * 90, " ".join(passage(6, 30_000)),
    ]
    return [(3 * i, t, None, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_subwords_equal_the_library(rows):
    rng = np.random.default_rng(1)
    texts = [r[1] for r in rows] + ["".join(rng.choice(list("ab 's\n'tle rv1.$E  "), 30)) for _ in range(500)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = subwords.SubwordEncoder(vocabulary(name))
        for at, ids, offsets in own.encode(pa.array(texts)):
            for i in range(len(offsets) - 1):
                assert ids[offsets[i] : offsets[i + 1]].tolist() == own.tokenizer.encode(texts[at + i] or "", add_special_tokens=False).ids


@pytest.mark.parametrize("ids", [[], [7], [0] * 300, [2**32 - 1] * 256 + [0], list(range(0, 90_000, 7)), [1] * 250 + [2**31] * 6])
def test_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    packed = token_blocks.pack(ids)
    assert (token_blocks.unpack(packed) == ids).all()
    assert (token_blocks.unpack(packed, 1, 2) == ids[256:512]).all()


def test_token_table(spark, docs, rows, tmp_path):
    path = str(tmp_path / "tokens")
    token_blocks.write_tokens(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2)
    found = sorted(token_blocks.read_tokens(spark, path).collect())
    encode, start = subwords.encoder(vocabulary("byte_bpe_50k.json")).tokenizer.encode, 0
    for row, (doc_id, text, *_) in zip(found, rows, strict=True):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_lexicon_numbers_words():
    words = sorted({"a", "ab", "abc", "bc", "c", "tab", "tabs", "labs"})
    data = np.frombuffer(lexicon.compile_words(words, {w: [i, i + 1] for i, w in enumerate(words)}), "<i8")
    found = lexicon.Lexicon(data)
    text = "".join([*words, "x", "tabsx", "la"])
    ends = np.cumsum([len(w) for w in [*words, "x", "tabsx", "la"]])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    assert found.numbers(codes, np.append(0, ends[:-1]), ends).tolist() == [*range(len(words)), -1, -1, -1]


@pytest.mark.parametrize(("most", "expected"), [(0, []), (2, ["of"]), (3, ["and", "of", "the"]), (9, ["and", "hut", "of", "the"])])
def test_frequent_words_come_by_whole_frequencies(spark, most, expected):
    counts = spark.createDataFrame([("the", 3), ("of", 5), ("and", 3), ("hut", 1)], "word string, n long")
    assert lexicon.frequent_words(counts, most) == expected


def test_word_codec(docs, rows):
    path = vocabulary("word_bpe_49k.json")
    found = {r.doc_id: r for r in lexicon.digests(docs, path, lexicon.build_lexicon(docs, path, most=50)).collect()}
    own = subwords.encoder(path).tokenizer
    for doc_id, text, *_ in rows:
        ids = own.encode(text or "", add_special_tokens=False).ids
        decoded = own.decode(ids, skip_special_tokens=False)
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_languages(spark):
    rng = np.random.default_rng(0)
    parts = {"xx": ["ba", "lo", "mi", "tra", "su"], "yy": ["sch", "ung", "ein", "ver", "ach"]}
    made = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(60)), lang, None) for i, lang in enumerate(["xx", "yy"] * 60)]
    made += [(900, None, "xx", None), (901, "12 34 !?", "yy", None), (902, "", None, None)]
    docs = spark.createDataFrame(made, SCHEMA)
    found = {r.doc_id: r for r in language.identify(docs, language.learn_dictionaries(docs.where("doc_id < 60"))).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang, _ in made[60:120])
    assert [(found[i].lang_pred, found[i].rejected) for i in (900, 901, 902)] == [("und", True)] * 3
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}


def test_close_calls_read_long_texts_whole():
    read, own = [], language.Identifier({"xx": b"some words", "yy": b"some words"})
    own.coders = [lambda x: read.append(len(x)) or b"tie"] * 2
    own.predict(pa.array(["word " * 2000]), language.MARGIN)
    assert sum(read) == 2 * 10_000 + 2 * 10_000


@pytest.mark.parametrize("n", [1, 2, 97, 1000])
def test_permutation_is_complete(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, seed=5)).collect()]
    assert sorted(places) == list(range(n))


def test_shards_are_even(spark):
    rows = spark.range(100).unionAll(spark.range(50)).withColumnRenamed("id", "doc_id")
    slots = defaultdict(list)
    for row in sharding.shuffle_into_shards(rows, ["doc_id"], shards=7).collect():
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [21, 21, 21, 21, 22, 22, 22]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shuffle_into_shards(rows.limit(0), ["doc_id"]).count() == 0


def test_near_copies(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(lowered(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert found == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}
    assert {r.doc_id for r in near_copies.one_of_each(docs).collect()} == {d for d in sets if group[d] == d}


def test_hot_group_of_near_copies(spark):
    """Hundreds of edits of one text, most of them linked only through others."""
    base, rng = passage(8, 200), np.random.default_rng(3)
    texts = []
    for i in range(300):
        words = list(base)
        for at in rng.choice(200, 3, replace=False):
            words[at] = f"edit{i}-{at}"
        texts.append((i, " ".join(words), None, None))
    sets = [{tuple(t[1].split()[i : i + 5]) for i in range(196)} for t in texts]
    group = list(range(300))
    links = [(a, b) for a, b in combinations(range(300), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert found == dict(enumerate(group))


def test_repeated_passages(docs, rows):
    words = {d: WORD.findall(t or "") for d, t, *_ in rows}
    first = {}
    for d, w in words.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), d)
    found = {r.doc_id: r for r in repeats.without_repeats(docs, tidy=True).collect()}
    for d, w in words.items():
        gone = {k for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < d for k in range(i, i + 50)}
        assert (found[d].n_words, found[d].n_removed, found[d].note) == (len(w), len(gone), "kept")
        assert found[d].text == " ".join(x for i, x in enumerate(w) if i not in gone)
    unchanged = {r.doc_id: r.text for r in repeats.without_repeats(docs).where("n_removed = 0").collect()}
    assert all(unchanged[d] == t for d, t, *_ in rows if d in unchanged)


def test_one_repeated_word_at_any_position(spark):
    """Neither the stretches nor the passage that ends in one start at a multiple of 25."""
    shared = [*passage(20, 20), *["b"] * 30]
    texts = [["x", *["a"] * 60], ["y", "z", *["a"] * 60], [*passage(21, 3), *shared, "end"], [*passage(22, 4), *shared], ["c"] * 49, ["v", *["c"] * 49]]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.n_removed for r in repeats.without_repeats(docs).collect()}
    assert found == {0: 0, 1: 60, 2: 0, 3: 50, 4: 0, 5: 0}


def test_few_runs_are_compared_to_find_repeats():
    rng = np.random.default_rng(5)
    passage = rng.integers(1 << 63, size=repeats.WINDOW, dtype=np.uint64)
    chosen = []
    for before in (1_000, 1_013):
        words = np.concatenate([rng.integers(1 << 63, size=before, dtype=np.uint64), passage, rng.integers(1 << 63, size=2_000, dtype=np.uint64)])
        runs = texts.windows(words, repeats.BLOCK)
        anchors = repeats._anchors(runs, np.array([0, len(words)]))
        assert anchors.mean() < 0.1
        chosen.append(set(runs[anchors].tolist()))
    assert len(chosen[0] & chosen[1]) >= 1


def test_language_model(docs, rows):
    tokens = {d: [*WORD.findall(lowered(t)), "\n"] for d, t, *_ in rows}
    counts = Counter(w for d, t in tokens.items() if d % 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    found = language_model.score_texts(docs, F.col("doc_id") % 2 == 1).collect()
    assert len(found) == len(rows)
    for row in found:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert sum(r.score for r in found if r.doc_id % 2) > sum(r.base_score for r in found if r.doc_id % 2)


def test_every_word_is_a_context(spark):
    """Each of many rare words tells the next one, so a further copy is nearly certain."""
    text = " ".join(f"w{i}" for i in range(150_000))
    docs = spark.createDataFrame([(i, text, None, None) for i in range(4)], SCHEMA)
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") < 3).collect()}
    assert found[3].score / found[3].n_tokens > -0.01


def test_frequent_words_cost_an_entry_a_chunk(spark):
    """However often "of" occurs, a chunk has two words and three pairs with its ends."""
    docs = spark.range(40).select(F.repeat(F.lit("of "), 20_000).alias("text"), F.col("id").alias("doc_id"), F.lit(1).alias("train")).coalesce(2)
    counts = language_model.count_keys(docs.mapInArrow(language_model.number_texts, language_model.TEXTS_SCHEMA), 8).collect()
    entries = defaultdict(int)
    for row in counts:
        entries[row.chunk] += (len(row.counts) - 1) // row.counts[0]
    assert set(entries.values()) == {5} and sum(r.n_tokens for r in counts) == 40 * 20_001


def test_search_is_exact(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 20, (700, 6)).astype(float)
    vectors[100:400] = vectors[0]  # many ties
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (720, [1.0, None]), (740, [float("nan")])]
    found = defaultdict(list)
    for row in vector_search.top_products(spark.createDataFrame(table, "vec_id long, vector array<double>"), F.col("vec_id") % 20 == 0, k=5).collect():
        found[row.query_id].append((row["rank"], row.vec_id, row.score))
    assert set(found) == set(range(0, 700, 20))
    for query, rows in found.items():
        scores = (vectors @ vectors[query]).astype(int)
        best = sorted((i for i in range(700) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert sorted(rows) == [(k + 1, i, scores[i]) for k, i in enumerate(best)]


def test_sketches(docs):
    halves = docs.select("doc_id", "text", F.substring("text", 1, 100_000).alias("half"))
    rows = fingerprints.with_sketch(fingerprints.with_sketch(halves, "text", "a"), "half", "b")
    found = {r.doc_id: r for r in rows.select("*", fingerprints.containment("a", "b").alias("inside"), fingerprints.merge("a", "b").alias("both")).collect()}
    assert found[54].inside > 0.95 and len(found[54].a) > len(found[54].b) > 1000
    assert all(r.inside == 1 and r.both == r.a for d, r in found.items() if d < 54)
    assert [found[d].a for d in (0, 3, 6)] == [[], [], []] and found[9].a


def test_packing(docs, rows):
    own = subwords.encoder(vocabulary("word_bpe_49k.json")).tokenizer
    ids = {d: np.array([*own.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for d, t, *_ in rows}
    sequences, covered = defaultdict(list), Counter()
    for row in packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2).collect():
        piece = ids[row.doc_id][row.start : row.start + row.length]
        assert (zlib.crc32(piece.tobytes()), len(piece), len(ids[row.doc_id])) == (row.ids_crc32, row.length, row.doc_tokens)
        sequences[row.sequence_id].append((row.offset, row.length))
        covered[row.doc_id] += row.length
    assert covered == {d: len(x) for d, x in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.WINDOW


def test_patterns_use_every_piece():
    histogram = np.bincount(np.random.default_rng(2).integers(1, 257, 20_000), minlength=257)
    plan = packing.patterns(histogram)
    used = Counter()
    for times, kinds in plan:
        assert sum(kinds) <= 256
        for kind in kinds:
            used[kind] += times
    assert all(used[k] == histogram[k] for k in range(257))
    assert (histogram * np.arange(257)).sum() / (256 * sum(t for t, _ in plan)) > 0.98


def test_empty_tables(docs):
    empty, path = docs.limit(0), vocabulary("word_bpe_49k.json")
    assert near_copies.near_copies(empty).count() == 0
    assert repeats.without_repeats(empty).count() == 0
    assert packing.pack_documents(empty, path, end_id=2).count() == 0
    assert language.learn_dictionaries(empty) == {}
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert lexicon.digests(empty, path, lexicon.build_lexicon(empty, path)).count() == 0
    assert vector_search.top_products(empty.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("vector")), F.lit(True)).count() == 0
