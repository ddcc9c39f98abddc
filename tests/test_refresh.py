"""Deliveries and files that arrive later, against a full run; all rows are made from the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from certlake.plans import cleaning, publication, refresh, streams, upsert
from certlake.sources import ledger, stage, tables
from tests.compare import rows_of


def same(left, right) -> bool:
    return sorted(rows_of(left), key=str) == sorted(rows_of(right), key=str)


@pytest.fixture
def register(spark, odd_dir, tmp_path):
    """The odd domestic register as a folder of two files, and a third one to add."""
    rows = tables.read_table(spark, odd_dir, tables.DOMESTIC).withColumn("_file", F.pmod(F.xxhash64("LMK_KEY"), F.lit(3)))
    folder = tmp_path / "domestic_certs.parquet"

    def add(number: int) -> None:
        rows.where(F.col("_file") == number).drop("_file").coalesce(1).write.mode("append").parquet(str(folder))

    add(0)
    add(1)
    return str(tmp_path), lambda: add(2)


def test_only_differing_homes_are_cleaned(spark, odd_dir, tmp_path):
    certificates, folder = tables.read_table(spark, odd_dir, tables.DOMESTIC), str(tmp_path / "gb")
    key = F.col("LMK_KEY")
    old = certificates.where(key % 5 != 0).withColumn("TENURE", F.when(key % 7 != 0, F.col("TENURE")))
    new = certificates.where(key % 6 != 0)
    refresh.apply_delivery(spark, old, odd_dir, folder)
    # All homes are new in the first delivery, so none are listed again.
    assert stage.current_version(spark, f"{folder}/affected") is None
    first = stage.read_stage(spark, f"{folder}/report").first()
    assert first.homes_cleaned == first.homes == refresh.home_digests(old).count()
    updated = refresh.apply_delivery(spark, new, odd_dir, folder)
    clean = cleaning.clean_domestic_frame(new, tables.read_table(spark, odd_dir, tables.LOCATIONS), cleaning.domestic_rules(spark, odd_dir))
    assert same(updated, publication.gb_domestic_frame(clean, cleaning.current_domestic_scotland(spark, odd_dir)))
    report = stage.read_stage(spark, f"{folder}/report").first()
    differing = refresh.differing_homes(refresh.home_digests(old), refresh.home_digests(new)).count()
    assert 0 < report.homes_cleaned <= differing < report.homes

    versions = [stage.current_version(spark, f"{folder}/{name}") for name in ("clean", "published")]
    again = refresh.apply_delivery(spark, new.unionAll(new.limit(20)).orderBy(F.desc("LMK_KEY")), odd_dir, folder)
    assert same(again, updated)
    assert stage.read_stage(spark, f"{folder}/report").first().homes_cleaned == 0
    assert versions == [stage.current_version(spark, f"{folder}/{name}") for name in ("clean", "published")]


def test_unchanged_registers_are_not_cleaned_again(spark, odd_dir, monkeypatch):
    first = publication.gb_domestic(spark, odd_dir)

    def refuse(*_, **__):
        raise AssertionError("cleaned again")

    monkeypatch.setattr(cleaning, "clean_domestic_frame", refuse)
    assert same(publication.gb_domestic(spark, odd_dir), first)


def test_work_goes_on_when_files_are_added(spark, register, tmp_path):
    root, add = register
    base = str(tmp_path / "work")
    folder, deliveries = ledger.work_folder(spark, base, root, tables.DOMESTIC)
    assert [len(d) for d in deliveries] == [2]
    assert ledger.work_folder(spark, base, root, tables.DOMESTIC) == (folder, deliveries)
    add()
    after, more = ledger.work_folder(spark, base, root, tables.DOMESTIC)
    assert (after, more[0], len(more[1])) == (folder, deliveries[0], 1)
    tables.read_table(spark, root, tables.DOMESTIC).limit(9).write.mode("overwrite").parquet(f"{tmp_path}/other.parquet")
    assert ledger.work_folder(spark, base, root, "other")[0] != folder


def test_upsert_reads_added_files_only(spark, register, monkeypatch):
    root, add = register
    upsert.upsert_latest_domestic(spark, root)
    add()
    read, whole = [], ledger.read_files
    monkeypatch.setattr(ledger, "read_files", lambda s, paths: read.extend(paths) or whole(s, paths))
    updated = upsert.upsert_latest_domestic(spark, root)
    assert len(read) == 1
    assert same(updated, upsert.newest_per_home(upsert.keyed_certificates(tables.read_table(spark, root, tables.DOMESTIC))))


def test_stream_reads_added_files_only(spark, register):
    root, add = register
    streams.stream_latest_certificate(spark, root)
    work = streams._work_dir(spark, root, "newest")
    add()
    updated = streams.stream_latest_certificate(spark, root)
    assert streams._work_dir(spark, root, "newest") == work
    batches = spark.read.text(f"{work}/checkpoint/sources/0/*").where("value like '{%'")
    assert batches.count() == len(tables.table_files(spark, root, tables.DOMESTIC)) == 3
    newest = upsert.keyed_certificates(tables.read_table(spark, root, tables.DOMESTIC)).select("UPRN").distinct()
    assert updated.count() == newest.count()
