"""Which files of a growing table a job has seen.

A job keeps what it has made so far in a work folder, with a list of the files that
it is made from.  When files were added, the job goes on in the same folder and
needs to read only those.  When a file was replaced or removed, what was made from it
can't be taken back, and the job begins a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certlake.sources.tables import table_files

_FILES = "_files"


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def _record(spark: SparkSession, path: str, lines: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, False)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()


def _recorded(spark: SparkSession, folder: str) -> list[dict[str, str]]:
    """The files of each delivery that the folder has seen, oldest first."""
    if not _children(spark, f"{folder}/{_FILES}"):
        return []
    lists = spark.read.text(f"{folder}/{_FILES}/list-*", wholetext=True).select(F.input_file_name().alias("list"), "value")
    return [dict(line.rsplit("\t", 1) for line in row.value.split("\n") if line) for row in lists.orderBy("list").collect()]


def work_folder(spark: SparkSession, base: str, root: str, name: str) -> tuple[str, list[list[str]]]:
    """The folder below ``base`` to go on in, and the table's files as they came.

    The second value has a list of paths for each delivery of files; the last is
    new if files were added since the last call.
    """
    present = table_files(spark, root, name)
    runs = [c for c in _children(spark, base) if c.startswith("run-")]
    deliveries = _recorded(spark, f"{base}/{runs[-1]}") if runs else []
    if any(present.get(path) != state for files in deliveries for path, state in files.items()):
        deliveries = []
    folder = f"{base}/{runs[-1]}" if deliveries else f"{base}/run-{len(runs) + 1:06d}"
    seen = {path for files in deliveries for path in files}
    added = {path: state for path, state in sorted(present.items()) if path not in seen}
    if added:
        _record(spark, f"{folder}/{_FILES}/list-{len(deliveries) + 1:06d}", [f"{path}\t{state}" for path, state in added.items()])
        deliveries.append(added)
    return folder, [list(files) for files in deliveries]


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Some files of a table, by path."""
    return spark.read.parquet(*paths)
