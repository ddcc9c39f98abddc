"""Stage tables: raw, clean and published tables written atomically.

A stage table is a folder of numbered versions ``v000001``, ``v000002``, ...
Each version is a complete Parquet table written by the executors; Spark's
output committer adds the ``_SUCCESS`` marker only once every task has
committed.  Readers take the highest version holding that marker, so a
reader never sees a half-written table, a job that dies mid-write leaves the
previous version current, and writing again replaces the table for readers
(older versions stay on disk), which is also how a GIS export is replaced
atomically.

Versions are found by listing the folder through Hadoop's file system API,
which works on HDFS and object stores alike and starts no Spark job.
"""

from __future__ import annotations

import re
import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")
_COMMITTED = "_SUCCESS"
_CLAIMING = threading.Lock()
_CLAIM = re.compile(r"^v(\d{6})\.claim$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """``(number, committed)`` of every version folder under ``path``."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        match = _VERSION.match(status.getPath().getName())
        if status.isDirectory() and match:
            marker = status.getPath().suffix("/" + _COMMITTED)
            found.append((int(match.group(1)), bool(fs.exists(marker))))
    return sorted(found)


def _claim_version(spark: SparkSession, path: str) -> int:
    """Take the next free version number.

    The file system creates a claim file for one writer only, so two writers never
    share a folder.  The number of a writer that dies stays unused.  Threads
    take turns, as a local file system isn't that strict.
    """
    fs, root = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    with _CLAIMING:
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        taken = [int(m.group(1)) for m in map(_CLAIM.match, names) if m] + [n for n, _ in _versions(spark, path)]
        version = max(taken, default=0)
        while True:
            version += 1
            try:
                fs.create(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v{version:06d}.claim"), False).close()
                return version
            except Py4JJavaError as error:
                if "AlreadyExists" not in error.java_exception.getClass().getName():
                    raise


def current_version(spark: SparkSession, path: str) -> int | None:
    """Latest committed version number of the stage table, or None."""
    committed = [n for n, ok in _versions(spark, path) if ok]
    return committed[-1] if committed else None


def write_stage(
    df: DataFrame,
    path: str,
    *,
    partition_by: list[str] | None = None,
    info: str = "",
    file_format: str = "parquet",
) -> int:
    """Write ``df`` as the next version of the stage table at ``path``.

    Returns the version number.  The data is written by the executors in
    parallel; the driver only names the folder.  ``info`` is kept as a
    one-line note beside the version, for people reading the folder.
    ``file_format`` is ``parquet`` or ``csv`` (for tools that read text).
    """
    spark = df.sparkSession
    version = _claim_version(spark, path)
    target = f"{path.rstrip('/')}/v{version:06d}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if file_format == "csv":
        writer = writer.option("header", "true").option("escape", '"')
    writer.format(file_format).save(target)
    if info:
        fs, _ = _fs(spark, path)
        jvm = spark.sparkContext._jvm
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{target}.info"), False)
        out.write(bytearray(info.encode("utf-8")))
        out.close()
    return version


def read_stage(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the current (or a given) version of a stage table."""
    if version is None:
        version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stage table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/v{version:06d}")


def version_info(spark: SparkSession, path: str) -> str | None:
    """The note beside the current version, or None if there is none."""
    version = current_version(spark, path)
    note = f"{path.rstrip('/')}/v{version or 0:06d}.info"
    fs, location = _fs(spark, note)
    return spark.read.text(note, wholetext=True).first()[0] if version and fs.exists(location) else None


def stage_and_reload(df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` as a stage table and return the stored result.

    Reading the written table back cuts the lineage: later steps and the
    caller start from the stored files, not from a re-run of the plan.
    """
    version = write_stage(df, path, **kwargs)
    return read_stage(df.sparkSession, path, version)
