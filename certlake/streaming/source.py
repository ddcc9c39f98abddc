"""Register tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def register_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of a register.

    ``folder`` is a folder of the register's own part files; with ``table``
    it is a folder of tables, of which ``<table>.parquet`` is read, whether
    that is a folder of part files or a single file (then only that file of
    the folder is picked up).  The schema comes from the files themselves (a
    metadata read), so new files must share it.  ``max_files_per_trigger``
    bounds the work of one micro-batch.
    """
    folder = folder.rstrip("/")
    pattern = None
    if table:
        path = f"{folder}/{table}.parquet"
        if _is_directory(spark, path):
            folder = path
        else:
            pattern = f"{table}.parquet"
    schema = spark.read.parquet(f"{folder}/{pattern}" if pattern else folder).schema
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
