"""The dataset manifest against one built in a single list, on rows made up for the test."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from certlake.llm.merkle import prove_records, record_digest

SCHEMA = "doc_id long, group string, digest string, changed string, root string"


def joined(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """Root of a tree, and what node ``at`` is hashed with."""
    beside = []
    while len(nodes) > 1:
        beside += nodes[at ^ 1 : (at ^ 1) + 1]
        nodes, at = [joined(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], beside


def plainly(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    roots = [climb([r[2] for r in groups[g]], 0)[0] for g in names]
    found = []
    for place, name in enumerate(names):
        nodes = [r[2] for r in groups[name]]
        root, over = climb(roots, place)
        for at, row in enumerate(groups[name]):
            own = climb([row[3] or row[2] if i == at else n for i, n in enumerate(nodes)], at)[0]
            version = climb([own if i == place else r for i, r in enumerate(roots)], place)[0]
            found.append((row[0], row[2], roots[place], root, joined(*climb(nodes, at)[1], *over), version))
    return sorted(found, key=str)


@pytest.mark.parametrize("height", [1, 2, 12])
def test_proofs_and_versions(spark, height):
    rows = [(i, f"g{i % 3}" if i % 7 else None, joined(str(i)), joined("now", str(i)) if i % 4 == 0 else None, "own") for i in range(75)]
    rows += [(None, "g1", joined("nameless"), None, "own"), (5, "g2", joined("5"), joined("5"), "own"), (90, "single", joined("90"), None, "own"), (91, "é", joined("91"), None, "own")]
    got = prove_records(spark.createDataFrame(rows, SCHEMA).repartition(3), height).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == plainly(rows)
    for row in got:
        changed = {r[2]: r[3] for r in rows}[row.leaf]
        assert (row.copied is None) == (changed in (None, row.leaf))
        assert row.copied is None or (row.copied[0], row.copied[-1]) == (changed, row.version_root)


def test_single_and_no_record(spark):
    one = prove_records(spark.createDataFrame([(1, None, "aa", "bb", "")], SCHEMA)).first()
    assert tuple(one) == (1, "aa", "aa", "aa", joined(), "bb", ["bb"])
    assert prove_records(spark.createDataFrame([], SCHEMA)).collect() == []


def test_record_digest(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string").select(record_digest(["a", "b", F.col("c"), "d"])).first()
    assert row[0] == joined("2:12-2:é0:")
