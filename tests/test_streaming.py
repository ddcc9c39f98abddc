"""Streaming jobs: equal to the batch result for any batch split, and a
stopped stream resumes without loss or double counting."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from certlake.plans import streams
from certlake.sources import tables
from certlake.streaming import jobs
from tests.compare import assert_same, rows_of


def _split_register(spark, folder: str, parts: int) -> str:
    """The domestic register rewritten as ``parts`` files in random order."""
    out = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    (
        tables.read_table(spark, folder, tables.DOMESTIC)
        .orderBy(F.rand(7))
        .repartition(parts)
        .write.mode("overwrite")
        .parquet(f"{out}/all")
    )
    return f"{out}/all"


@pytest.mark.parametrize(
    "name,job,sql",
    [
        ("latest", streams.stream_latest_certificate, streams.NEWEST_CERTIFICATE_SQL),
        ("daily", streams.stream_daily_lodgements, streams.DAILY_LODGEMENTS_SQL),
        ("unknown", streams.stream_unknown_values, streams.DOMESTIC_UNKNOWN_VALUES_SQL),
    ],
)
def test_stream_equals_batch(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def _resume_twice(run, spark, odd_dir):
    """Run over the first half of the files, stop, add the rest, resume."""
    split = _split_register(spark, odd_dir, 6)
    files = sorted(f for f in os.listdir(split) if f.endswith(".parquet"))
    source = tempfile.mkdtemp(prefix="source-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    for f in files[:3]:
        shutil.copy(f"{split}/{f}", source)
    run(source, work)
    for f in files[3:]:
        shutil.copy(f"{split}/{f}", source)
    return run(source, work)


def test_newest_resumes_after_stop(spark, odd_dir):
    def run(source, work):
        return jobs.stream_newest_certificates(spark, source, work, table=None, max_files_per_trigger=1)

    assert_same(_resume_twice(run, spark, odd_dir), odd_dir, streams.NEWEST_CERTIFICATE_SQL)


def test_daily_counts_each_certificate_once_across_restarts(spark, odd_dir):
    def run(source, work):
        return jobs.stream_daily_lodgements(spark, source, work, table=None, max_files_per_trigger=2)

    assert_same(_resume_twice(run, spark, odd_dir), odd_dir, streams.DAILY_LODGEMENTS_SQL)


def test_unknown_values_resume(spark, odd_dir):
    vocabulary = tables.read_table(spark, odd_dir, tables.VOCABULARY)

    def run(source, work):
        return jobs.stream_unknown_values(spark, source, vocabulary, work, table=None, max_files_per_trigger=1)

    assert_same(_resume_twice(run, spark, odd_dir), odd_dir, streams.DOMESTIC_UNKNOWN_VALUES_SQL)


def test_rerun_of_finished_stream_changes_nothing(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    first = rows_of(jobs.stream_daily_lodgements(spark, odd_dir, work))
    again = rows_of(jobs.stream_daily_lodgements(spark, odd_dir, work))
    assert sorted(first, key=str) == sorted(again, key=str)


def test_table_stored_as_a_folder_of_parts(spark, odd_dir):
    # The same tables, with the domestic register written by Spark as a
    # folder of part files instead of one file.
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    tables.read_table(spark, odd_dir, tables.DOMESTIC).repartition(4).write.parquet(f"{folder}/domestic_certs.parquet")
    shutil.copy(f"{odd_dir}/field_vocabulary.parquet", folder)
    assert_same(streams.stream_latest_certificate(spark, folder), odd_dir, streams.NEWEST_CERTIFICATE_SQL)
    assert_same(streams.stream_unknown_values(spark, folder), odd_dir, streams.DOMESTIC_UNKNOWN_VALUES_SQL)


def test_compaction_keeps_results(spark, odd_dir):
    # Compact after every run: the second run reads the snapshot plus the
    # batches written since.
    def newest(source, work):
        return jobs.stream_newest_certificates(spark, source, work, table=None, max_files_per_trigger=1, compact_after=1)

    def daily(source, work):
        return jobs.stream_daily_lodgements(spark, source, work, table=None, max_files_per_trigger=2, compact_after=1)

    assert_same(_resume_twice(newest, spark, odd_dir), odd_dir, streams.NEWEST_CERTIFICATE_SQL)
    assert_same(_resume_twice(daily, spark, odd_dir), odd_dir, streams.DAILY_LODGEMENTS_SQL)


def test_compaction_snapshot_records_last_batch(spark, odd_dir):
    from certlake.streaming import sink

    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    split = _split_register(spark, odd_dir, 3)
    jobs.stream_unknown_values(
        spark, split, tables.read_table(spark, odd_dir, tables.VOCABULARY), work, table=None,
        max_files_per_trigger=1, compact_after=2,
    )
    version, last = sink.snapshot_through(spark, f"{work}/updates")
    assert version == 1 and last == 2
    assert sink.committed_batches(spark, f"{work}/updates", after=last) == []


def test_sink_reads_one_committed_attempt_per_batch(spark):
    from certlake.streaming import sink

    root = tempfile.mkdtemp(prefix="sink-", dir="/tmp") + "/out"
    write = sink.batch_writer(root)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    write(rows, 0)
    write(rows, 0)  # a replayed batch: a second, identical attempt
    write(rows.where("k = 1"), 1)
    # an attempt that never committed (no _SUCCESS marker)
    os.makedirs(f"{root}/batch_id=2/attempt=unfinished")
    back = sink.read_batches(spark, root, "k long, v string")
    assert sorted((r["batch_id"], r["k"]) for r in back.collect()) == [(0, 1), (0, 2), (1, 1)]
