"""Golden cases for the column functions and relational operators, on small
rows built here (including nulls, padding, ties and odd text)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from certlake.functions.ages import age_band
from certlake.functions.keys import parse_uprn
from certlake.functions.publish import publish_fuel, publish_solar, publish_tenure
from certlake.functions.text import normalise_u_value, split_bilingual, standardise_text
from certlake.operators.dictionary import map_distinct
from certlake.operators.relational import (
    harmonise_names,
    latest_per_key,
    pad_columns,
    union_registers,
)


def _map(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_split_bilingual(spark):
    got = _map(spark, split_bilingual, ["a|b|", "|a", "a | b", "a|b|c", "a", "|", None, "Eng|Cym|More|Mwy"])
    assert got == ["a", "", "a ", "a|b|c", "a", "|", None, "EngMore"]


def test_standardise_text(spark):
    got = _map(spark, standardise_text, ["Fully  Double & Glazed", "a   b", "Average thermal transmittance = 0.3", "?" * 52 + "x"])
    assert got == ["full double and glazed", "a  b", "0.3", ", x"]


def test_normalise_u_value(spark):
    # Descriptions made up for the test, with deliberately garbled units.
    values = [
        "average thermal transmittance 0.3 w/m?k",
        "0.3 w/m²k",
        "0.089 w/m-¦k",
        "18 w/m2k",
        "12.5 w/m2k",
        "nan w/m2k",
        "abc w/m2k",
        "-0.25 w/m2k",
        "solid, no insulation",
        "pitched - wall w/m2k",
        "1.234 w/m2k",
    ]
    got = _map(spark, normalise_u_value, values)
    assert got == [
        "average thermal transmittance 0.3 w/m2k",
        "0.30 w/m2k",
        "0.089 w/m2k",
        "18.00 w/m2k",
        "12.5 w/m2k",
        "nan w/m2k",
        "NA w/m2k",
        "0.25 w/m2k",
        "solid, no insulation",
        "pitched  wall w/m2k",
        "1.23 w/m2k",
    ]


def test_parse_uprn(spark):
    # Keys made up for the test, padded or malformed on purpose.
    got = _map(spark, parse_uprn, [" 12 ", "12.0", "12.", "12.5", "", None, "1e5", "x12", "99999999999999999999"])
    assert got == [12, 12, 12, None, None, None, None, None, None]


def test_age_bands(spark):
    got = _map(
        spark,
        age_band,
        ["England and Wales: 1900-1929", "2019.0", "1899", "1900", "2012", "before 1919", "2008 onwards",
         "NO DATA!", "INVALID!", "odd text", None, "-5"],
    )
    assert got == ["1900-1929", "2012 onwards", "before 1900", "1900-1929", "2012 onwards", "before 1900",
                   "2007-2011", None, None, "odd text", None, "before 1900"]


def test_publication_wording(spark):
    assert _map(spark, publish_tenure, ["NO DATA!", "Rental (private)", "owner-occupied"]) == [
        "unknown", "rented (private)", "owner-occupied"]
    assert _map(spark, publish_fuel, ["Gas: mains gas", "electricity (not community)", " Oil: heating oil\t"]) == [
        "mains gas", "electricityity", "heating oil"]
    assert _map(spark, publish_solar, ["N", "TRUE", "Yes", None]) == ["no", "yes", "Yes", None]


def _rules(spark):
    return spark.createDataFrame(
        [
            ("f", 1, "substring", "aa", "a"),
            ("f", 2, "recode", "a", "b"),
            ("f", 3, "recode", "b", "c"),
            ("f", 4, "recode", "drop", None),
            ("f", 5, "substring", "x", "y"),
            ("g", 1, "recode", "c", "zzz"),
        ],
        "field string, seq int, kind string, from_text string, to_text string",
    )


def test_map_distinct_equals_direct(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["A & B", "a & b", None, "A & B", "x"])], "i int, v string")
    mapped = {r["i"]: r["v"] for r in map_distinct(df, "v", standardise_text).collect()}
    direct = {r["i"]: r["v"] for r in df.withColumn("v", standardise_text("v")).collect()}
    assert mapped == direct


def test_latest_per_key_nulls_last_and_ties(spark):
    rows = [
        (1, 10, dt.date(2020, 1, 1)),
        (1, 9, dt.date(2020, 1, 1)),
        (1, 8, None),
        (2, 7, None),
        (2, 5, None),
        (3, 4, dt.date(2019, 1, 1)),
        (3, 4, dt.date(2019, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, id long, d date")
    got = {r["k"]: r["id"] for r in latest_per_key(df, "k", "d", ties=["id"]).collect()}
    assert got == {1: 9, 2: 5, 3: 4}


@settings(max_examples=5, deadline=None)
@given(st.integers(1, 12))
def test_latest_per_key_unique_under_any_partitioning(spark, parts):
    df = spark.range(0, 500).select((F.col("id") % 7).alias("k"), F.col("id"), (F.col("id") % 5).alias("d"))
    out = latest_per_key(df.repartition(parts), "k", "d", ties=["id"])
    assert out.count() == out.select("k").distinct().count() == 7


def test_union_pads_and_widens(spark):
    a = spark.createDataFrame([(1, True)], "k long, flag boolean")
    b = spark.createDataFrame([(2, "Yes", "x")], "k long, flag string, extra string")
    got = sorted(tuple(r) for r in union_registers([a, b], allow_missing=True).collect())
    assert got == [(1, "true", None), (2, "Yes", "x")]
    assert pad_columns(a, {"TENURE": "string"}).columns == ["k", "flag", "TENURE"]
    assert harmonise_names(a, {"k": "UPRN", "absent": "x"}).columns == ["UPRN", "flag"]


def _py_key(text):
    if text is None:
        return None
    t = text.strip(" ")
    import re

    if not re.fullmatch(r"[0-9]+(\.0*)?", t):
        return None
    n = int(t.split(".")[0])
    return n if n < 2**63 else None


def _py_truncate(text):
    import math
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    if math.isinf(v) or not (-2147483649.0 < v < 2147483648.0):
        return None
    return int(v)


_KEYISH = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[0-9]{1,14}(\.0{0,2})? ?\Z"),
    st.from_regex(r"\A[0-9.eE+ -]{0,8}\Z"),
    st.text(max_size=6),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(_KEYISH, min_size=1, max_size=30))
def test_key_parsing_matches_plain_python(spark, values):
    assert _map(spark, parse_uprn, values) == [_py_key(v) for v in values]
