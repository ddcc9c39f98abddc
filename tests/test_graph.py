"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from certlake.operators.graph import connected_keys, with_group_size
from certlake.plans import buildings
from tests.compare import assert_same


def _union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for k, v in links:
        if k is None:
            continue
        find(("k", k))
        if v is not None:
            a, b = find(("k", k)), find(("v", v))
            if a != b:
                parent[a] = b
    members = {}
    for k, _ in links:
        if k is not None:
            members.setdefault(find(("k", k)), set()).add(k)
    return {k: (min(m), len(m)) for m in members.values() for k in m}


def _groups(spark, links):
    df = spark.createDataFrame(links, "k long, v long")
    rows = with_group_size(connected_keys(df, "k", "v")).collect()
    return {r["k"]: (r["group_id"], r["group_size"]) for r in rows}


def test_chain_hub_and_isolated_keys(spark):
    # A long chain 1-2-...-40 through values, a hub value shared by keys
    # 100..160, a key with no value, a null key and repeated links.
    links = [(i, 1000 + i) for i in range(1, 41)] + [(i + 1, 1000 + i) for i in range(1, 40)]
    links += [(k, 5000) for k in range(100, 161)] + [(160, 1001)]
    links += [(300, None), (None, 7000), (301, 7001), (301, 7001)]
    random.Random(1).shuffle(links)
    assert _groups(spark, links) == _union_find(links)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.one_of(st.none(), st.integers(0, 12))), max_size=60))
def test_random_graphs(spark, links):
    assert _groups(spark, links) == _union_find(links)


def test_building_groups_match_their_sql(spark, odd_dir):
    assert_same(buildings.link_building_references(spark, odd_dir), odd_dir, buildings.BUILDING_GROUPS_SQL)
