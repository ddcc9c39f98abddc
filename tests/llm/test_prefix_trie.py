"""The conversation trie against a dictionary of all beginnings.

The chat turns are made up for the test.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import md5, sha256

import pytest

from certlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plainly(rows: list[tuple], more: list[int]) -> list[tuple]:
    turns, passing = defaultdict(list), defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            content = (role or "", text or "")
            digest = md5(f"{len(content[0])}:{''.join(content)}".encode()).hexdigest()
            turns[conv_id].append((turn is not None, turn or 0, digest, *content))
    own = {c: tuple(t[3:] for t in sorted(turns[c])) for c in {*turns, *more}}
    for conv_id, all_turns in own.items():
        for depth in range(len(all_turns) + 1):
            passing[all_turns[:depth]].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in passing:
        if node:
            children[node[:-1]] += 1
    for node, members in passing.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].split()) if node else 0
    return sorted(
        (
            (
                min(members), len(node), min(passing[node[:-1]]) if node else None, len(members), children[node], leaves[node], saved[node],
                sha256(",".join(str(c) for c in sorted(members) if len(own[c]) == len(node)).encode()).hexdigest(),
            )
            for node, members in passing.items()
        ),
        key=str,
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    hello = [("user", "hello there"), ("assistant", "hi"), ("user", None), (None, "what  now\n")]
    talks = {c: hello[: c % 6] + [("user", f"only {c}")] * (c % 3) for c in range(1, 40)}
    talks[100] = hello + [("user", f"turn {i}") for i in range(150)]
    talks[101] = talks[100][:90] + [("user", "another way")] * 70
    talks[102] = talks[100]
    talks[-5] = hello
    found = [(c, i if i else None, role, text, "own") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    return [*found, (None, 0, "user", "nobody's", "own"), (7, 1, *hello[1], "own")]


def test_trie(spark, rows):
    more = [6, 200, 20_000]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in [*more, None]], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plainly(rows, more)


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).collect() == []
    only = prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == plainly([], [4])
