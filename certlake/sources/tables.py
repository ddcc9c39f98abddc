"""Named register tables stored as Parquet in one folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

DOMESTIC = "domestic_certs"
SCOT_DOMESTIC = "scot_domestic_certs"
NONDOMESTIC = "nondom_certs"
SCOT_NONDOMESTIC = "scot_nondom_certs"
DISPLAY = "display_certs"
RECOMMENDATIONS = "domestic_recommendations"
CLEAN_VOCABULARY = "clean_vocabulary"
SURVEY = "home_survey_certs"
LOCATIONS = "uprn_locations"
VOCABULARY = "field_vocabulary"
RULES = "text_rules"
DOMESTIC_RULES = "cleaning_rules"
NONDOMESTIC_RECOMMENDATIONS = "nondom_recommendations"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether ``<root>/<name>.parquet`` exists (a listing, no job)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def table_files(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The table's data files: path, and length and time of the last change (a listing, no job)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = {}
    while files.hasNext():
        file = files.next()
        if not file.getPath().getName().startswith(("_", ".")):
            found[str(file.getPath())] = f"{file.getLen()} {file.getModificationTime()}"
    return found


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """A short name for the table's present files.

    It changes when a file is added, replaced or removed, so work kept under
    it belongs to exactly this input.
    """
    found = table_files(spark, root, name)
    return hashlib.sha256("\n".join(f"{path} {state}" for path, state in sorted(found.items())).encode()).hexdigest()[:16]
