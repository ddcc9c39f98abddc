"""Batch merges of the newest-certificate table."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from certlake.plans import upsert
from certlake.sources import tables
from certlake.streaming import sink
from tests.compare import assert_same, rows_of


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp") + "/table"


def test_yearly_merges_equal_one_pass(spark, odd_dir):
    assert_same(upsert.upsert_latest_domestic(spark, odd_dir), odd_dir, upsert.NEWEST_PER_HOME_SQL)


def test_any_batch_order_gives_the_same_table(spark, odd_dir):
    batches = upsert.yearly_batches(tables.read_table(spark, odd_dir, tables.DOMESTIC))
    random.Random(3).shuffle(batches)
    assert_same(upsert.merge_all(spark, _fresh("shuffled-"), batches), odd_dir, upsert.NEWEST_PER_HOME_SQL)


def test_restart_resumes_and_remerge_changes_nothing(spark, odd_dir):
    batches = upsert.yearly_batches(tables.read_table(spark, odd_dir, tables.DOMESTIC))
    path = _fresh("restart-")
    upsert.merge_all(spark, path, batches[:4])
    # A stop after writing a version but before its ledger entry: the batch
    # is merged again on restart.
    again = batches[3][1]
    upsert.merge_batch(spark, path, "replayed-" + batches[3][0], again)
    result = upsert.merge_all(spark, path, batches)
    assert_same(result, odd_dir, upsert.NEWEST_PER_HOME_SQL)
    before = sorted(rows_of(result), key=str)
    assert upsert.merge_batch(spark, path, batches[5][0], batches[5][1]) is False
    assert sorted(rows_of(upsert.merge_all(spark, path, batches)), key=str) == before


def test_a_batch_is_appended_and_later_folded(spark, monkeypatch):
    """Made-up homes: a batch writes its own rows only, until a snapshot is due."""
    monkeypatch.setattr(upsert, "COMPACT_AFTER", 3)
    schema = "UPRN string, LMK_KEY long, INSPECTION_DATE date, LODGEMENT_DATE date, CURRENT_ENERGY_RATING string, CURRENT_ENERGY_EFFICIENCY int"
    day = dt.date(2020, 1, 1)
    path = _fresh("append-")
    first = [(str(i), i, day, day, "C", 70) for i in range(50)]
    upsert.merge_batch(spark, path, "first", spark.createDataFrame(first, schema))
    upsert.merge_batch(spark, path, "second", spark.createDataFrame([("7", 99, day, day, "A", 95)], schema))
    appended = sink.committed_batches(spark, path)
    assert [spark.read.parquet(f).count() for f in sorted(appended)] == [50, 1]
    assert sink.snapshot_through(spark, path) == (None, -1)
    upsert.merge_batch(spark, path, "third", spark.createDataFrame([("8", 1, None, day, "G", 5)], schema))
    assert sink.snapshot_through(spark, path) == (1, 2)
    upsert.merge_batch(spark, path, "fourth", spark.createDataFrame([("9", 100, day, day, "B", 85)], schema))
    got = {r["UPRN"]: r["LMK_KEY"] for r in upsert.read_latest(spark, path).collect()}
    assert got == {i: i for i in range(50)} | {7: 99, 9: 100}


def test_a_second_call_merges_only_what_is_missing(spark, odd_dir, monkeypatch):
    first = sorted(rows_of(upsert.upsert_latest_domestic(spark, odd_dir)), key=str)

    def refuse(*_):
        raise AssertionError("a merged batch was written again")

    monkeypatch.setattr(sink, "batch_writer", refuse)
    assert sorted(rows_of(upsert.upsert_latest_domestic(spark, odd_dir)), key=str) == first
