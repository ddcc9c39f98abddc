"""The newest row of each key in wide tables, on rows made up for the test."""

from __future__ import annotations

import re
from datetime import date

from certlake.operators.relational import latest_per_key, newest_rows


def _certificates(spark):
    rows = [(i % 40, None if i % 3 == 0 else date(2020, 1, 1 + i % 5), i, f"text {i}", None) for i in range(300)]
    rows += [(100, None, 7, "only", None), (101, date(2021, 1, 1), None, "no number", None)]
    return spark.createDataFrame(rows + rows[:50] + rows[-2:], "k long, d date, id long, note string, other string")


def test_same_rows_as_sorting_whole_rows(spark):
    certificates = _certificates(spark)
    got = newest_rows(certificates, "k", "d", "id")
    assert got.columns == certificates.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, latest_per_key(certificates, "k", "d", ties=["id"]).collect()))


def test_lookup_drops_keys_and_adds_columns(spark):
    places = spark.createDataFrame([(1, "here"), (100, "there"), (999, "nowhere")], "k long, place string")
    got = newest_rows(_certificates(spark), "k", "d", "id", places)
    assert sorted((r["k"], r["place"]) for r in got.collect()) == [(1, "here"), (100, "there")]


def test_whole_rows_are_hashed_not_sorted(spark):
    plan = newest_rows(_certificates(spark), "k", "d", "id")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and not re.search("SortMergeJoin", plan)
