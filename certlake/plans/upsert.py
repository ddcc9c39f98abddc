"""Keep a newest-certificate-per-home table current by merging batches.

Merging a batch appends its own newest rows and never rewrites the rest of the
table; readers keep the newest of what the batches hold for each home.  Now
and then the batches are folded into a snapshot, so reading stays cheap.  A
ledger records the merged batches.  Because "newest" is idempotent and
order-free, merging a batch again after a stop between the write and the
ledger entry changes nothing, and the result equals one pass over all batches
in any order.  A table has one writer at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.functions.keys import UPRN_KEY_SQL, parse_uprn
from certlake.operators.relational import latest_per_key
from certlake.session import stage_dir
from certlake.sources import ledger, stage, tables
from certlake.streaming import sink

LATEST_COLUMNS = [
    "UPRN",
    "LMK_KEY",
    "INSPECTION_DATE",
    "LODGEMENT_DATE",
    "CURRENT_ENERGY_RATING",
    "CURRENT_ENERGY_EFFICIENCY",
]
LATEST_SCHEMA = (
    "UPRN bigint, LMK_KEY bigint, INSPECTION_DATE date, LODGEMENT_DATE date, "
    "CURRENT_ENERGY_RATING string, CURRENT_ENERGY_EFFICIENCY int"
)
_LEDGER = "_batches"
#: So many appended batches are folded into a snapshot.
COMPACT_AFTER = 20


def keyed_certificates(certificates: DataFrame) -> DataFrame:
    """The kept columns with the text key parsed; null keys dropped."""
    return certificates.select(
        parse_uprn(F.col("UPRN")).alias("UPRN"), *LATEST_COLUMNS[1:]
    ).where(F.col("UPRN").isNotNull())


def newest_per_home(rows: DataFrame) -> DataFrame:
    """Latest inspection per home (undated last); ties to the highest id."""
    return latest_per_key(rows, "UPRN", "INSPECTION_DATE", ties=[F.col("LMK_KEY").desc()]).select(*LATEST_COLUMNS)


def _ledger(spark: SparkSession, table_path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{_LEDGER}")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def merged_batches(spark: SparkSession, table_path: str) -> set[str]:
    """Ids of the batches already merged into the table.

    The ledger is a folder with one small marker file per merged batch,
    holding the number it was appended under; listing it starts no job.
    """
    fs, folder = _ledger(spark, table_path)
    if not fs.exists(folder):
        return set()
    return {unquote(status.getPath().getName()) for status in fs.listStatus(folder)}


def _record(spark: SparkSession, table_path: str, batch_id: str, number: int) -> None:
    fs, folder = _ledger(spark, table_path)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(folder, quote(batch_id, safe="")), False)
    out.write(bytearray(f"batch {number}\n".encode("utf-8")))
    out.close()


def merge_batch(spark: SparkSession, table_path: str, batch_id: str, certificates: DataFrame) -> bool:
    """Merge one batch of raw certificates; False when it was merged before."""
    if batch_id in merged_batches(spark, table_path):
        return False
    _, folded = sink.snapshot_through(spark, table_path)
    appended = [sink.batch_number(f) for f in sink.committed_batches(spark, table_path, after=folded)]
    number = max([folded, *appended]) + 1
    sink.batch_writer(table_path, lambda batch: newest_per_home(keyed_certificates(batch)))(certificates, number)
    _record(spark, table_path, batch_id, number)
    if len(appended) + 1 >= COMPACT_AFTER:
        sink.compact(spark, table_path, LATEST_SCHEMA, newest_per_home)
    return True


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The table: the newest certificate per home over all merged batches."""
    return newest_per_home(sink.read_batches(spark, table_path, LATEST_SCHEMA))


def merge_all(spark: SparkSession, table_path: str, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Merge the batches in order, skipping merged ones; return the table."""
    for batch_id, certificates in batches:
        merge_batch(spark, table_path, batch_id, certificates)
    return read_latest(spark, table_path)


def yearly_batches(
    certificates: DataFrame, first_year: int = 2012, landing: str | None = None
) -> list[tuple[str, DataFrame]]:
    """The register split by lodgement year: one batch of every year before
    ``first_year`` (the initial load), then one batch per later year.

    With ``landing``, the kept columns are first written once, partitioned
    by year, so each batch reads only its own partition instead of
    filtering the whole register; a copy that is there already is used.
    Only the list of years is gathered on the driver.
    """
    year = F.year("LODGEMENT_DATE")
    source = certificates.select(*LATEST_COLUMNS)
    if landing:
        if stage.current_version(certificates.sparkSession, landing) is None:
            stage.write_stage(source.withColumn("_year", year), landing, partition_by=["_year"])
        source = stage.read_stage(certificates.sparkSession, landing)
        year = F.col("_year")
    years = sorted(
        r["y"] for r in source.select(year.alias("y")).distinct().collect() if r["y"] is not None
    )
    batches = [("initial", source.where((year < first_year) | year.isNull()))]
    batches += [(str(y), source.where(year == y)) for y in years if y >= first_year]
    return [(batch_id, frame.select(*LATEST_COLUMNS)) for batch_id, frame in batches]


def upsert_latest_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the newest-certificate table from yearly lodgement batches.

    A call after a stop merges only the batches that are still missing, and a
    call after files were added reads only those.  The table is built anew when a
    file was replaced or removed.
    """
    base = f"{stage_dir(spark)}/latest-domestic/{hashlib.sha256(source_dir.encode()).hexdigest()[:16]}"
    work, deliveries = ledger.work_folder(spark, base, source_dir, tables.DOMESTIC)
    table = f"{work}/table"
    for number, files in enumerate(deliveries):
        if f"{number}" not in merged_batches(spark, table):
            batches = yearly_batches(ledger.read_files(spark, files), landing=f"{work}/batches-{number}")
            for year, certificates in batches:
                merge_batch(spark, table, f"{number}-{year}", certificates)
            _record(spark, table, f"{number}", len(batches))
    return read_latest(spark, table)


# DuckDB SQL stating the table: one pass over the whole register.
NEWEST_PER_HOME_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY DESC) AS rn
  FROM (SELECT {UPRN_KEY_SQL} AS key, * FROM domestic_certs) WHERE key IS NOT NULL
)
SELECT key AS UPRN, LMK_KEY, INSPECTION_DATE, LODGEMENT_DATE, CURRENT_ENERGY_RATING, CURRENT_ENERGY_EFFICIENCY
FROM r WHERE rn = 1
"""
