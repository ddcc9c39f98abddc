"""The domestic register as a stream: newest certificate per home, daily
lodgements and unknown categorical values, each run over the table's files
until they are all processed.

A run after a stop takes up where the last one ended, and a run after files were
added reads only those.  When files were replaced or removed, it starts afresh.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from certlake.functions.keys import UPRN_KEY_SQL
from certlake.operators import quality
from certlake.session import stage_dir
from certlake.sources import ledger, tables
from certlake.streaming import jobs


def _work_dir(spark: SparkSession, source_dir: str, job: str, *versions: str) -> str:
    base = "/".join([stage_dir(spark), "streams", job, hashlib.sha256(source_dir.encode()).hexdigest()[:16], *versions])
    return ledger.work_folder(spark, base, source_dir, tables.DOMESTIC)[0]


def stream_latest_certificate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest certificate per home, kept as the domestic register streams in."""
    return jobs.stream_newest_certificates(
        spark, source_dir, _work_dir(spark, source_dir, "newest"), table=tables.DOMESTIC
    )


def stream_daily_lodgements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Certificates lodged per day, counted once each, as the register streams in."""
    return jobs.stream_daily_lodgements(
        spark, source_dir, _work_dir(spark, source_dir, "daily"), table=tables.DOMESTIC
    )


def stream_unknown_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorical values outside their vocabulary, reported as certificates stream in."""
    return jobs.stream_unknown_values(
        spark,
        source_dir,
        tables.read_table(spark, source_dir, tables.VOCABULARY),
        _work_dir(spark, source_dir, "unknown", tables.table_version(spark, source_dir, tables.VOCABULARY)),
        quality.DOMESTIC_VOCABULARY_COLUMNS,
        table=tables.DOMESTIC,
    )


# DuckDB SQL stating what each stream's final result equals.

NEWEST_CERTIFICATE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY INSPECTION_DATE DESC NULLS LAST, LMK_KEY) AS rn
  FROM (SELECT {UPRN_KEY_SQL} AS key, LMK_KEY, INSPECTION_DATE, CURRENT_ENERGY_RATING FROM domestic_certs)
  WHERE key IS NOT NULL
)
SELECT key AS UPRN, LMK_KEY, INSPECTION_DATE, CURRENT_ENERGY_RATING FROM r WHERE rn = 1
"""

DAILY_LODGEMENTS_SQL = """
SELECT LODGEMENT_DATE AS day, count(DISTINCT LMK_KEY) AS certificates FROM domestic_certs GROUP BY 1
"""

DOMESTIC_UNKNOWN_VALUES_SQL = (
    "WITH v AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{f}' AS field, CAST({c} AS VARCHAR) AS value FROM domestic_certs"
        for c, f in quality.DOMESTIC_VOCABULARY_COLUMNS.items()
    )
    + "\n)\n"
    + """SELECT column_name, value, count(*) AS rows
FROM v
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM field_vocabulary w WHERE w.field = v.field AND w.value = v.value)
GROUP BY column_name, value
"""
)
