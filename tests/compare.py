"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "domestic_certs",
    "scot_domestic_certs",
    "nondom_certs",
    "scot_nondom_certs",
    "display_certs",
    "domestic_recommendations",
    "uprn_locations",
    "field_vocabulary",
    "text_rules",
    "cleaning_rules",
    "clean_vocabulary",
    "home_survey_certs",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [_norm(r) for r in cur.fetchall()]


def assert_same(df: DataFrame, folder: str, sql: str) -> None:
    """Same column names (in order) and the same rows as a multiset."""
    names, expected = sql_rows(duckdb_over(folder), sql)
    assert df.columns == names, (df.columns, names)
    actual = rows_of(df)
    got, want = Counter(actual), Counter(expected)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)} rows)"
