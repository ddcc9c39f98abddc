"""Values that readers and published tables must or must not hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from certlake.functions.keys import parse_uprn
from certlake.operators.graph import with_group_size
from certlake.plans import publication
from certlake.sources.archive import _arrow_uri
from certlake.sources.csv import read_inferred_csv, read_two_header_csv

MARKERS = ["NO DATA!", "NODATA!", "INVALID!", "N/A", "no data!", "invalid!", "%%MAINHEATCONTROL%%"]


def test_no_marker_or_legacy_notice_is_published(spark, medium_dir):
    table = publication.gb_domestic(spark, medium_dir)
    text = [F.col(c) for c, kind in table.dtypes if kind == "string"]
    bad = reduce(lambda a, b: a | b, (c.isin(MARKERS) | c.contains("backwards compatibility") | c.startswith("sap05:") for c in text))
    assert table.where(bad).count() == 0
    assert table.count() > 0


def test_key_may_not_end_in_a_line_break(spark):
    # Keys made up for this test.
    rows = spark.createDataFrame([("12",), ("12\n",), (" 12.0 ",)], "k string")
    assert [r[0] for r in rows.select(parse_uprn("k")).collect()] == [12, None, 12]


def test_inferred_numbers_may_be_missing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,t\n1,x\nNA,y\n")
    table = read_inferred_csv(spark, str(tmp_path / "a.csv"))
    assert dict(table.dtypes)["n"] == "int"
    assert [tuple(r) for r in table.collect()] == [(1, "x"), (None, "y")]


def test_two_header_file_keeps_sparse_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Title,\nA,B\nA,\n1,2\n")
    rows = read_two_header_csv(spark, [str(tmp_path / "a.csv")]).collect()
    assert sorted(map(tuple, rows)) == [("1", "2"), ("A", None)]


def test_object_store_names():
    assert _arrow_uri("s3a://bucket/a.zip") == "s3://bucket/a.zip"
    assert _arrow_uri("file:///tmp/a.zip") == "file:///tmp/a.zip"


def test_group_holding_most_rows_is_counted(spark):
    groups = spark.range(1000).select(F.col("id").alias("key"), F.when(F.col("id") < 800, 0).otherwise(F.col("id")).alias("group_id"))
    sizes = {r[0]: r[1] for r in with_group_size(groups).groupBy("group_size").count().collect()}
    assert sizes == {800: 800, 1: 200}
